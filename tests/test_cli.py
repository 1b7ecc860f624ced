"""Test the CLI commands on plain files that contain only the record columns."""

from datetime import datetime

import pytest

from spokecast.cli import build_parser, main
from spokecast.schema import FORECAST_LOG_SCHEMA, HISTORY_SCHEMA
from tests import awkward
from tests.helpers import (
    HEADER,
    collect_column,
    forecast,
    make_dataframe,
    make_csv_line,
    report,
    make_request,
    collect_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, *args):
        home_args = (
            []
            if name in ("query", "show", "superseded")
            else ["--home", tmp_path / "home"]
        )
        main([str(arg) for arg in (name, *args, *home_args, "--log-level", "OFF")])

    return run_command


@pytest.fixture
def uploads(tmp_path):
    hourly_lines = [
        make_csv_line(f"{day}-1-2024 {hour}:00", count=5 * hour)
        for day in (1, 2)
        for hour in range(24)
    ]
    lines_by_folder = {
        "train": [f"{HEADER},count", *hourly_lines],
        "test": [HEADER, make_csv_line("1/20/2025 6:00")],
    }
    for folder, lines in lines_by_folder.items():
        (tmp_path / "uploads" / folder).mkdir(parents=True)
        (tmp_path / "uploads" / folder / "rentals.csv").write_text("\n".join(lines))
    return tmp_path / "uploads"


@pytest.fixture
def tables(tmp_path):
    rows_by_table = {
        "rental_history": [
            report(record_id, f"5-1-{2023 + record_id % 2} 8:00")
            for record_id in range(20)
        ],
        "forecast_requests": [make_request(1, station_id=11)],
        "forecast_log": [forecast(1)],
    }
    return awkward.write_tables(tmp_path, rows_by_table)


def test_text_lines_are_scored_from_watched_folder(
    run, linear_model_path, settings, tmp_path
):
    inbox = tmp_path / "inbox"
    csv_line = "1/20/2011 0:00,1,0,1,1,10.5,11.25,56,26.5"
    inbox.mkdir()
    for index, text in enumerate(
        [f"{csv_line}\r\nhello\r\ufeff{csv_line}\n", make_csv_line()]
    ):
        (inbox / f"{index}.txt").write_bytes(text.encode())
        options = ("--drain", "--store-conditions", "--model", linear_model_path)
        run("score-lines", "--inbox", inbox, *options)

    prediction_rows = collect_rows(
        settings.table("predictions").read(), "datetime", "humidity"
    )
    assert prediction_rows == [(datetime(2011, 1, 20), 56)] * 2 + [
        (datetime(2025, 1, 5, 8), 60)
    ]
    assert collect_column(settings.quarantine("stream_scoring").read(), "body") == [
        b"hello"
    ]


def test_malformed_lines_are_quarantined_with_raw_text(run, uploads, settings):
    # Synthetic malformed lines. The first has a decimal comma.
    reasons_by_line = {
        make_csv_line(temp="10,66"): "wrong number of fields",
        "5-1-2025 8:00,1,0": "wrong number of fields",
        make_csv_line(temp="10d"): "temp: malformed",
        make_csv_line(atemp="0x1p3"): "atemp: malformed",
        make_csv_line(humidity="56.0"): "humidity: malformed",
    }
    for folder, label in (("train", ",7"), ("test", "")):
        with open(uploads / folder / "rentals.csv", "a") as file:
            file.writelines(
                f"\n{line}{label}"
                for line in [*reasons_by_line, make_csv_line(temp="NaN")]
            )
    run("train", "--input", uploads / "train", "--regressor", "linear")
    run("predict", "--input", uploads / "test", "--run-id", 1)

    for name, label in (("training", ",7"), ("scoring/1", "")):
        expected = {line + label: reason for line, reason in reasons_by_line.items()}
        actual = dict(
            collect_rows(settings.quarantine(name).read(), "faulty_line", "reason")
        )
        assert actual == {**expected, None: "temp: not_finite"}
    assert settings.table("predictions").read().count() == 1


def test_explore_prints_reports_and_show_reads_saved_report(
    run, uploads, tmp_path, capsys
):
    run("explore", "--input", uploads / "train", "--reports", tmp_path / "reports")
    assert "encoded_preview" in capsys.readouterr().out
    run("show", tmp_path / "reports" / "profile")
    assert "approx_distinct" in capsys.readouterr().out


def test_compare_splits_randomly_without_ids_and_saves_best_model(
    run, uploads, settings
):
    run("compare", "--input", uploads / "train")
    best_df = settings.report("comparison").read().filter("is_best")
    assert collect_column(best_df, "model_name") == [settings.models().load().name]


@pytest.mark.parametrize(
    ("command", "source", "written"),
    [
        ("clean", "rental_history", "clean_history"),
        ("split", "rental_history", "sides"),
        ("features", "rental_history", "features"),
        ("tune", "rental_history", "reports/tuning"),
        ("promote", "rental_history", "reports/promotion"),
        ("merge-history", "rental_history", "current_history"),
        ("refresh-daily", "rental_history", "daily_demand"),
        ("merge-forecasts", "forecast_log", "latest_forecasts"),
        ("deliver-batches", "forecast_log", "forecast_batches"),
    ],
)
def test_batch_commands_write_their_table(
    run, tables, settings, command, source, written
):
    run(command, "--input", f"{tables}/{source}.parquet", "--format", "parquet")
    assert collect_rows(settings.table(written).read())


@pytest.mark.parametrize(
    ("command", "written"),
    [("score-new", "forecast_log"), ("rescore", "served_forecasts")],
)
def test_scoring_commands_resume_from_existing_log(
    run, tables, settings, linear_model_path, command, written
):
    request_args = (
        "--input",
        f"{tables}/forecast_requests.parquet",
        "--format",
        "parquet",
    )
    log_args = ("--start-from", f"{tables}/forecast_log.parquet")
    run(command, *request_args, *log_args, "--model", linear_model_path)
    assert collect_column(settings.table(written).read(), "station_id") == [10, 11]


def test_upload_commands(run, uploads, settings):
    run("load-uploads", "--root", uploads)
    run("watch-uploads", "--inbox", uploads / "test", "--drain")
    run("forecast-uploads", "--root", uploads)
    output_tables = ("train_uploads", "scoring_files", "predictions")
    assert [settings.table(name).read().count() for name in output_tables] == [48, 1, 1]


def test_watch_errors_joins_forecasts_with_history(spark, run, tmp_path, settings):
    log_path = str(tmp_path / "log")
    history_path = str(tmp_path / "history")
    history_row = report(1, "5-1-2025 8:00", loaded_at=datetime(2025, 1, 6))
    make_dataframe(spark, FORECAST_LOG_SCHEMA, [forecast(1)]).write.parquet(log_path)
    make_dataframe(spark, HISTORY_SCHEMA, [history_row]).write.parquet(history_path)
    run("watch-errors", "--forecasts", log_path, "--history", history_path, "--drain")
    assert collect_column(settings.table("daily_forecast_errors").read(), "mae") == [5]


def test_missing_model_or_column_exits_with_one_line_error(run, uploads):
    with pytest.raises(
        SystemExit, match="^spokecast predict: no model has been published"
    ):
        run("predict", "--input", uploads / "test")
    with pytest.raises(
        SystemExit, match="^spokecast train: count should be int but is missing"
    ):
        run("train", "--input", uploads / "test")


def test_superseded_lists_older_table_version(run, tables, settings, capsys):
    for _ in range(2):
        run(
            "split",
            "--input",
            f"{tables}/rental_history.parquet",
            "--format",
            "parquet",
        )
    capsys.readouterr()
    run("superseded", settings.path("sides"))
    (path,) = capsys.readouterr().out.splitlines()
    assert path.startswith(settings.path("sides/v1-"))


def test_stream_default_batch_limit_interval_and_table():
    args = build_parser().parse_args(["stream", "--topic", "feed", "--home", "home"])
    assert (args.batch_limit, args.interval, args.table) == (10_000, 2, "predictions")


def test_named_query_writes_parquet_output(spark, run, tables, tmp_path):
    run("query", "stable_split", "--tables", tables, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20
