"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from spokecast.cli.commands import COMMANDS
from spokecast.cli.options import Call, session_options
from spokecast.ml.regressors import NoTrainingRows
from spokecast.schema import SchemaError
from spokecast.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "spokecast", description="Forecast demand at cycle-hire stations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in (*options, session_options):
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spokecast").setLevel(logging.INFO)
    job_name = f"spokecast {args.command}"
    spark = build_session(args.app_name or job_name, args.log_level, dict(args.conf))
    try:
        args.run(Call(spark, args))
    except (FileExistsError, FileNotFoundError, NoTrainingRows, SchemaError) as exc:
        raise SystemExit(f"{job_name}: {exc}") from exc
