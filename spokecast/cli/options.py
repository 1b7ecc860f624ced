"""Shared CLI option groups, and the context that resolves them into inputs and settings."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokecast.operators.splits import (
    SEED,
    TRAIN_FRACTION,
    SplitFunction,
    with_random_side,
    with_stable_side,
)
from spokecast.settings import Settings
from spokecast.sources import topics
from spokecast.sources.csv_files import read_csv, read_csv_inferred
from spokecast.storage.database import URL_ENV_VAR, Database
from spokecast.storage.tables import PERIODS
from spokecast.streaming.runner import TRIGGER_INTERVAL_SECONDS, StreamRun

Options = Callable[[ArgumentParser], object]

SPLITS = {"random": with_random_side, "stable": with_stable_side}


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


PAIRS = {"type": _key_value, "action": "append", "default": [], "metavar": "KEY=VALUE"}


def option(name: str, **kwargs: object) -> Options:
    """Define a command-specific option. Arguments are forwarded to `add_argument`."""
    return lambda parser: parser.add_argument(name, **kwargs)


def defaults(**overrides: object) -> Options:
    """Override the defaults of shared options for one command."""
    return lambda parser: parser.set_defaults(**overrides)


def session_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("session").add_argument
    add("--app-name", help="name of the Spark application")
    add("--log-level", default="ERROR", help="level of Spark's own log")
    add("--conf", **PAIRS, help="a Spark setting")
    add("--rows", type=int, default=20, help="how many rows of a result to print")


def input_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("input").add_argument
    add("--input", required=True, help="file or folder")
    add("--format", choices=("csv", "parquet"), default="csv")
    add(
        "--infer-types",
        action="store_true",
        help="infer CSV types, at the cost of one more pass",
    )
    add(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted CSV fields",
    )


def split_options(parser: ArgumentParser) -> None:
    help_text = (
        "unless the command says otherwise: stable if there is a record_id, else random"
    )
    parser.add_argument("--split", choices=SPLITS, help=help_text)


def settings_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("locations and training").add_argument
    add(
        "--home",
        required=True,
        help="folder for everything that has no location of its own",
    )
    add("--model", help="where the serving model is saved and loaded")
    add("--reports", help="where profiles and metrics go")
    add("--quarantine", help="where rejected rows go")
    add("--jdbc-url", help=f"database for the forecasts; default: ${URL_ENV_VAR}")
    add(
        "--jdbc-option",
        **PAIRS,
        help="a JDBC option; credentials come from the environment",
    )
    add(
        "--connections",
        type=int,
        default=Database.connections,
        help="tasks writing at once",
    )
    add(
        "--table",
        default=Settings.predictions_name,
        help="name of the relational output table",
    )
    add(
        "--insert-only",
        action="store_true",
        help="the table is yours; only append its columns",
    )
    add(
        "--store-conditions",
        action="store_true",
        help="keep the conditions beside each forecast",
    )
    add(
        "--period",
        choices=PERIODS,
        default=Settings.period,
        help="unit in which merges rewrite",
    )
    add(
        "--seed",
        type=int,
        default=SEED,
        help="seed of the split and of the tree models",
    )
    add(
        "--train-share",
        type=float,
        default=TRAIN_FRACTION,
        help="share of the rows to train on",
    )


def topic_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("topic").add_argument
    add(
        "--topic",
        required=True,
        help="Kafka topic; without --servers, a Parquet folder",
    )
    add("--servers", help="Kafka bootstrap servers")
    add(
        "--wait-limit-ms",
        type=int,
        default=topics.WAIT_LIMIT_MS,
        help="longest wait of a fetch",
    )
    add("--kafka-option", **PAIRS, help="an option of the Kafka connector")
    add(
        "--batch-limit",
        type=int,
        default=topics.BATCH_LIMIT,
        help="most messages per batch",
    )
    add(
        "--file-rows",
        type=int,
        default=topics.FILE_ROWS,
        help="most messages in a folder's file",
    )


def stream_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("stream").add_argument
    add("--group", help="consumer group; each one keeps its own progress")
    add("--checkpoint", help="where progress is kept; default: below --home")
    add(
        "--interval",
        type=float,
        default=TRIGGER_INTERVAL_SECONDS,
        help="seconds from batch to batch",
    )
    add("--drain", action="store_true", help="take what is there and stop")


@dataclass
class Call:
    """A command's SparkSession and parsed arguments, with helpers to build inputs and settings."""

    spark: SparkSession
    args: Namespace

    @cached_property
    def settings(self) -> Settings:
        args = self.args
        jdbc_options = dict(self.args.jdbc_option)
        return Settings(
            self.spark,
            args.home,
            model_path=args.model,
            report_path=args.reports,
            quarantine_path=args.quarantine,
            database=Database.from_environment(
                args.jdbc_url, jdbc_options, args.connections
            ),
            predictions_name=args.table,
            insert_only=args.insert_only,
            store_conditions=args.store_conditions,
            period=args.period,
            seed=args.seed,
            train_share=args.train_share,
        )

    def input(self, schema: Mapping[str, str], with_faults: bool = False) -> DataFrame:
        """Read `--input` as a DataFrame. `schema` and `with_faults` apply only to CSV input."""
        args = self.args
        if args.format == "parquet":
            return self.spark.read.parquet(args.input)
        if args.infer_types:
            return read_csv_inferred(
                self.spark, args.input, args.multiline, with_faults
            )
        return read_csv(self.spark, args.input, schema, args.multiline, with_faults)

    def split_for(self, history: DataFrame) -> SplitFunction:
        return SPLITS[
            self.args.split
            or ("stable" if "record_id" in history.columns else "random")
        ]

    def messages(self) -> DataFrame:
        """Subscribe to `--topic` and return a streaming DataFrame."""
        args = self.args
        if args.servers:
            limits = args.batch_limit, args.wait_limit_ms
            options = dict(args.kafka_option)
            topic = topics.KafkaTopic(
                args.servers, args.topic, args.group, *limits, options
            )
        else:
            topic = topics.FolderTopic(args.topic, args.batch_limit, args.file_rows)
        return topic.subscribe(self.spark)

    def run_stream(
        self,
        start_query: Callable[..., StreamingQuery],
        *sources: DataFrame,
        **kwargs: object,
    ) -> None:
        """Start a streaming query on `sources` and block until it terminates."""
        args = self.args
        consumer_name = f"{args.command}-{args.group}" if args.group else args.command
        checkpoint = args.checkpoint or self.settings.checkpoint(consumer_name)
        run = StreamRun(checkpoint, args.interval, args.drain)
        start_query(*sources, self.settings, run, **kwargs).awaitTermination()

    def show(self, df: DataFrame) -> None:
        df.show(self.args.rows, truncate=60)
