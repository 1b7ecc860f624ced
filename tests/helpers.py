"""Helpers for building small test inputs and comparing results."""

import math
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd

from spokecast.operators.frames import create_small_dataframe
from spokecast.plans import sql_fragments as sql
from spokecast.schema import (
    FORECAST_LOG_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGES_SCHEMA,
    OUTLOOK_LOG_SCHEMA,
    REQUESTS_SCHEMA,
    to_ddl,
)

UPLOAD_LINES_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    "folder": "string",
    "line_text": "string",
}
TABLE_SCHEMAS = {
    "rental_history": HISTORY_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
    "feed_messages": MESSAGES_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "forecast_log": FORECAST_LOG_SCHEMA,
    "outlook_log": OUTLOOK_LOG_SCHEMA,
}

HEADER = "datetime,season,holiday,workingday,weather,temp,atemp,humidity,windspeed"
VALID_CONDITIONS = {
    "season": 1,
    "holiday": 0,
    "workingday": 1,
    "weather": 2,
    "temp": 9.5,
    "atemp": 8.25,
    "humidity": 60,
    "windspeed": 12.0,
}


def report(record_id, time="5-1-2024 8:00", **overrides):
    ids = {"record_id": record_id, "city_id": 1, "station_id": 10}
    defaults = {"count": 20, "loaded_at": datetime(2024, 6, 1)}
    return {**ids, "datetime": time, **VALID_CONDITIONS, **defaults, **overrides}


def make_request(request_id, time="5-1-2025 8:00", **overrides):
    ids = {"request_id": request_id, "city_id": 1, "station_id": 10}
    return {**ids, "datetime": time, **VALID_CONDITIONS, **overrides}


def forecast(forecast_id, time=datetime(2025, 1, 5, 8), **overrides):
    ids = {
        "forecast_id": forecast_id,
        "batch_id": 1,
        "model_name": "old",
        "station_id": 10,
    }
    return {
        **ids,
        "datetime": time,
        "count": 15.0,
        "written_at": datetime(2025, 1, 1),
        **overrides,
    }


def as_outlook(forecast_row):
    return {
        "outlook_id": forecast_row["forecast_id"],
        "run_id": forecast_row["batch_id"],
        **forecast_row,
    }


def make_csv_line(time="5-1-2025 8:00", **overrides):
    return ",".join(map(str, [time, *{**VALID_CONDITIONS, **overrides}.values()]))


def message(
    message_id,
    body=make_csv_line(),
    station_id=10,
    received_at=datetime(2025, 1, 5, 8, 1),
):
    body = body.encode() if isinstance(body, str) else body
    return dict(
        zip(MESSAGES_SCHEMA, (message_id, station_id, received_at, body), strict=True)
    )


def make_dataframe(spark, schema, rows):
    return create_small_dataframe(
        spark, [[row[name] for name in schema] for row in rows], to_ddl(schema)
    )


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as tuples in a deterministic order."""
    table = df.select(*columns or ["*"]).toArrow()
    return in_order(tuple(row.values()) for row in table.to_pylist())


def collect_column(df, column):
    return [value for (value,) in collect_rows(df, column)]


def in_order(rows):
    def sort_key(value):
        if value is None or value != value:
            return (value is not None, 0)
        return (2, float(f"{value:.6e}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_same_rows(actual, expected):
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def _load_with_features(folder, relation, extra="0 AS unused"):
    statement = f"SELECT *, {sql.FEATURE_ARRAY} AS features, {extra} FROM {relation}"
    pdf = connect_duckdb(folder).execute(statement).df()
    return pdf.assign(hour=pdf.datetime.dt.hour)


def load_valid_history(folder):
    """Load valid history into pandas, with `features` and the `digest` for deterministic splits."""
    digest = "('0x' || md5('123:' || record_id)[:8])::BIGINT AS digest"
    return _load_with_features(folder, sql.VALID_HISTORY, digest)


def load_valid_requests(folder):
    labelled_sql = "(SELECT *, 0 AS count FROM forecast_requests)"
    valid_sql = sql.VALID_HISTORY.replace("rental_history", labelled_sql)
    return _load_with_features(folder, valid_sql).drop(columns="count")


def load_valid_feed(folder):
    valid_sql = f"(SELECT * EXCLUDE (body, fields) FROM {sql.PARSED_MESSAGES} WHERE reason IS NULL)"
    return _load_with_features(folder, valid_sql)


def fit_reference_linear_model(train_pdf):
    """Fit least squares on the full training set with NumPy and return a prediction function."""
    features = np.stack(train_pdf.features)
    label = train_pdf["count"].to_numpy(float)
    feature_means = features.mean(axis=0)
    coefficients = np.linalg.lstsq(
        features - feature_means, label - label.mean(), rcond=1e-10
    )[0]
    return lambda pdf: pd.Series(
        (np.stack(pdf.features) - feature_means) @ coefficients + label.mean(),
        pdf.index,
    )


def rmse(forecasts, actuals):
    return float(
        np.sqrt(np.mean((np.asarray(actuals, float) - np.asarray(forecasts)) ** 2))
    )


def assert_follows_demand(scored_pdf, history_pdf, correlation=0.5):
    """Assert forecasts correlate with, and match the scale of, mean demand by day type and hour."""
    historical_means = (
        history_pdf.groupby(["workingday", "hour"])["count"].mean().rename("usual")
    )
    joined_pdf = scored_pdf.join(historical_means, on=["workingday", "hour"]).dropna(
        subset="usual"
    )
    assert np.isfinite(scored_pdf["count"]).all()
    assert joined_pdf["count"].corr(joined_pdf.usual) >= correlation
    assert 0.5 <= joined_pdf["count"].mean() / joined_pdf.usual.mean() <= 2
