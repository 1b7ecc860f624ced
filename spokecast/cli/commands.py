"""The commands. A function's name is its command, and its docstring is the help text."""

from collections.abc import Callable, Sequence

from spokecast.cli.options import (
    Call,
    Options,
    defaults,
    input_options,
    option,
    settings_options,
    split_options,
    stream_options,
    topic_options,
)
from spokecast.jobs import (
    exploration,
    incremental,
    preparation,
    scoring,
    training,
    uploads,
)
from spokecast.ml.regressors import MODEL_NAMES
from spokecast.operators.uploads import TRAINING_FOLDER
from spokecast.plans.catalog import all_queries
from spokecast.schema import (
    FORECAST_LOG_SCHEMA,
    HISTORY_SCHEMA,
    REQUESTS_SCHEMA,
    to_ddl,
)
from spokecast.sources.topics import BATCH_BYTES, watch_lines
from spokecast.sources.upload_files import stream_raw_lines
from spokecast.storage.commits import CommitLog
from spokecast.storage.tables import VersionedTable
from spokecast.streaming import intake, monitoring
from spokecast.streaming import scoring as live_scoring

Command = Callable[[Call], None]

COMMANDS: dict[str, tuple[Command, Sequence[Options]]] = {}

BATCH = (input_options, settings_options)
STREAM = (stream_options, settings_options)
TOPIC_STREAM = (topic_options, *STREAM)


def command(*options: Options) -> Callable[[Command], Command]:
    """Declare a command with the options that it takes."""

    def declare(run: Command) -> Command:
        COMMANDS[run.__name__.replace("_", "-")] = run, options
        return run

    return declare


@command(*BATCH)
def explore(call: Call) -> None:
    """Profile the history: schema, previews, statistics and rows by calendar part."""
    for name, report in exploration.explore(
        call.input(HISTORY_SCHEMA), call.settings
    ).items():
        print(name)
        call.show(report)


@command(*BATCH)
def clean(call: Call) -> None:
    """Store each usable report once, by month, and quarantine the others."""
    call.show(
        preparation.clean(call.input(HISTORY_SCHEMA, with_faults=True), call.settings)
    )


@command(*BATCH, split_options)
def split(call: Call) -> None:
    """Store the history as a training and a test side."""
    history = call.input(HISTORY_SCHEMA)
    call.show(
        preparation.write_train_test_split(
            history, call.settings, call.split_for(history)
        )
    )


@command(*BATCH)
def features(call: Call) -> None:
    """Store the feature vector and the count of every usable report."""
    call.show(
        preparation.write_features(
            call.input(HISTORY_SCHEMA, with_faults=True), call.settings
        )
    )


@command(
    *BATCH,
    split_options,
    defaults(split="random"),
    option("--regressor", choices=MODEL_NAMES, default="boosted"),
)
def train(call: Call) -> None:
    """Fit a model, by default on a random split, report its error, and make it the serving one."""
    history = call.input(HISTORY_SCHEMA, with_faults=True)
    training.train(history, call.settings, call.args.regressor, call.split_for(history))
    call.show(call.settings.report("training").read())


@command(*BATCH, split_options)
def compare(call: Call) -> None:
    """Fit all four regressors on one split, and make the best the serving model."""
    history = call.input(HISTORY_SCHEMA, with_faults=True)
    call.show(training.compare(history, call.settings, call.split_for(history)))


@command(*BATCH, split_options)
def tune(call: Call) -> None:
    """Try depths and tree counts for boosting, and make the best the serving model."""
    history = call.input(HISTORY_SCHEMA, with_faults=True)
    call.show(training.tune(history, call.settings, call.split_for(history)))


@command(*BATCH)
def promote(call: Call) -> None:
    """Retrain, and replace the serving model only if the latest quarter is forecast better."""
    call.show(training.promote(call.input(HISTORY_SCHEMA), call.settings))


@command(
    *BATCH, option("--run-id", type=int, help="a retry under the same id adds no rows")
)
def predict(call: Call) -> None:
    """Score expected conditions, and append the forecasts to the output table."""
    requests = call.input(REQUESTS_SCHEMA, with_faults=True)
    call.show(scoring.predict(requests, call.settings, call.args.run_id))


@command(
    *BATCH,
    option("--start-from", help="Parquet forecast log to start the stored log from"),
)
def score_new(call: Call) -> None:
    """Score the requested slots that the stored forecast log does not cover yet."""
    if call.args.start_from:
        scoring.init_forecast_log(
            call.spark.read.parquet(call.args.start_from), call.settings
        )
    call.show(scoring.score_new(call.input(REQUESTS_SCHEMA), call.settings))


@command(
    *BATCH,
    option("--start-from", help="Parquet forecast log to fill the served table from"),
)
def rescore(call: Call) -> None:
    """Score all requested slots anew, and merge them over the served forecasts."""
    if call.args.start_from:
        scoring.init_serving_table(
            call.spark.read.parquet(call.args.start_from), call.settings
        )
    call.show(scoring.rescore(call.input(REQUESTS_SCHEMA), call.settings))


@command(*BATCH)
def merge_history(call: Call) -> None:
    """Merge late and corrected reports into a table with one report per slot."""
    call.show(incremental.merge_reports(call.input(HISTORY_SCHEMA), call.settings))


@command(*BATCH)
def merge_forecasts(call: Call) -> None:
    """Merge logged forecasts into a table with the latest one per slot."""
    call.show(
        incremental.merge_forecasts(call.input(FORECAST_LOG_SCHEMA), call.settings)
    )


@command(*BATCH)
def refresh_daily(call: Call) -> None:
    """Bring the daily rentals per city up to date with the reports loaded since the last time."""
    call.show(
        incremental.refresh_daily_totals(call.input(HISTORY_SCHEMA), call.settings)
    )


@command(*BATCH, defaults(table="forecast_batches"))
def deliver_batches(call: Call) -> None:
    """Write logged batches to a relational table; a retried batch replaces its rows."""
    incremental.deliver_batches(
        call.input(FORECAST_LOG_SCHEMA), call.settings, call.args.table
    )


@command(
    option("--root", required=True, help="folder that holds the upload folders"),
    option("--folder", default=TRAINING_FOLDER, help="the one to load"),
    settings_options,
)
def load_uploads(call: Call) -> None:
    """Load a folder of CSV files whose headers differ into one typed table."""
    call.show(uploads.load_uploads(call.args.root, call.args.folder, call.settings))


@command(
    option("--root", required=True, help="folder with train/ and test/"),
    settings_options,
)
def forecast_uploads(call: Call) -> None:
    """Train on the uploaded training files, and score the uploaded scoring files."""
    call.show(uploads.forecast_uploads(call.args.root, call.settings))


@command(
    option("--inbox", required=True, help="folder in which scoring files arrive"),
    *STREAM,
)
def watch_uploads(call: Call) -> None:
    """Load each scoring file once, as it arrives."""
    call.run_stream(
        intake.start_loading_files, stream_raw_lines(call.spark, call.args.inbox)
    )


@command(
    *TOPIC_STREAM,
    option("--drop-redeliveries", action="store_true", help="score each message once"),
    option("--follow-model", action="store_true", help="switch to newly saved models"),
)
def stream(call: Call) -> None:
    """Score live messages, and append the forecasts to the output table."""
    call.run_stream(
        live_scoring.start_scoring,
        call.messages(),
        drop_redeliveries=call.args.drop_redeliveries,
        follow_model=call.args.follow_model,
    )


@command(
    option(
        "--inbox", required=True, help="folder in which headerless text files arrive"
    ),
    option("--batch-bytes", type=int, default=BATCH_BYTES, help="most text per batch"),
    *STREAM,
)
def score_lines(call: Call) -> None:
    """Score each line of arriving text files, and append the forecasts to the output table."""
    lines = watch_lines(call.spark, call.args.inbox, call.args.batch_bytes)
    call.run_stream(live_scoring.start_scoring, lines)


@command(*TOPIC_STREAM)
def station_forecasts(call: Call) -> None:
    """Keep each station's newest conditions and their forecast."""
    call.run_stream(live_scoring.start_station_forecasts, call.messages())


@command(*TOPIC_STREAM)
def daily_totals(call: Call) -> None:
    """Keep the sum of live forecasts per station and day."""
    call.run_stream(live_scoring.start_daily_totals, call.messages())


@command(*TOPIC_STREAM)
def land(call: Call) -> None:
    """Relay all messages to a folder per day, stamped and decoded."""
    call.run_stream(intake.start_landing, call.messages())


@command(*TOPIC_STREAM)
def parse_feed(call: Call) -> None:
    """Store well-formed messages as typed records."""
    call.run_stream(intake.start_parsing, call.messages())


@command(*TOPIC_STREAM)
def encode_feed(call: Call) -> None:
    """Store usable messages as feature vectors."""
    call.run_stream(intake.start_encoding, call.messages())


@command(*TOPIC_STREAM)
def sort_feed(call: Call) -> None:
    """Pass usable messages on, and quarantine the others with a reason."""
    call.run_stream(intake.start_sorting, call.messages())


@command(*TOPIC_STREAM)
def log_batches(call: Call) -> None:
    """Log what each batch of messages took, accepted and rejected."""
    call.run_stream(
        monitoring.start_batch_log, call.messages(), batch_limit=call.args.batch_limit
    )


@command(*TOPIC_STREAM)
def watch_lag(call: Call) -> None:
    """Keep, hour by hour, how many messages arrive and how late."""
    call.run_stream(monitoring.start_lag_monitor, call.messages())


@command(*TOPIC_STREAM)
def watch_profile(call: Call) -> None:
    """Keep a daily profile of the live conditions."""
    call.run_stream(monitoring.start_profile_monitor, call.messages())


@command(
    option(
        "--forecasts",
        required=True,
        help="folder of arriving Parquet forecast log files",
    ),
    option("--history", required=True, help="folder of arriving Parquet history files"),
    *STREAM,
)
def watch_errors(call: Call) -> None:
    """Match forecasts with arriving reports, and keep each model's daily error."""
    forecasts = call.spark.readStream.schema(to_ddl(FORECAST_LOG_SCHEMA)).parquet(
        call.args.forecasts
    )
    reports = call.spark.readStream.schema(to_ddl(HISTORY_SCHEMA)).parquet(
        call.args.history
    )
    call.run_stream(monitoring.start_error_monitor, forecasts, reports)


@command(
    option("name", choices=all_queries(), metavar="NAME"),
    option("--tables", required=True, help="folder that holds the input tables"),
    option("--output", help="new Parquet folder for the result; default: print it"),
)
def query(call: Call) -> None:
    """Run a named query on a folder of input tables."""
    result = all_queries()[call.args.name](call.spark, call.args.tables)
    if call.args.output:
        result.write.parquet(call.args.output)
    else:
        call.show(result)


@command(option("path"))
def show(call: Call) -> None:
    """Print a table, report or quarantine that a job has stored."""
    table = VersionedTable(call.spark, call.args.path)
    call.show(
        table.read() if table.exists() else call.spark.read.parquet(call.args.path)
    )


@command(option("path"))
def superseded(call: Call) -> None:
    """List the folders of a stored table or model that only older versions use."""
    for path in CommitLog(call.spark, call.args.path).superseded():
        print(path)
