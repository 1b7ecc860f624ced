"""Tests for report queries on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from spokecast.plans import accuracy, preparation, profiling, uploads
from tests.awkward import NAN, write_tables
from tests.helpers import (
    UPLOAD_LINES_SCHEMA,
    as_outlook,
    forecast,
    report,
    make_request,
    collect_rows,
)

EIGHT, NINE, TEN = (datetime(2025, 1, 5, hour) for hour in (8, 9, 10))


def january_datetime(day, hour=0):
    return datetime(2025, 1, day, hour)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: collect_rows(
        query(spark, write_tables(tmp_path, tables))
    )


def test_models_are_ranked_on_common_slots(result):
    history = [
        report(1, "5-1-2025 8:00", count=20),
        report(2, "5-1-2025 9:00", count=20),
    ]
    forecasts = [
        forecast(1, EIGHT, model_name="a", count=23.0),
        forecast(2, NINE, model_name="a", count=500.0),
        forecast(3, EIGHT, model_name="b", count=20.0),
        forecast(4, EIGHT, model_name="b", count=16.0),
    ]
    ranking = result(
        accuracy.best_model_per_city, rental_history=history, forecast_log=forecasts
    )
    assert ranking == [(1, "a", 1, 3.0, 1), (1, "b", 1, 4.0, 2)]


def test_missing_values_are_imputed_by_day_with_city_fallback(result):
    history = [
        *[report(1, temp=2.0, weather=3)] * 2,
        report(2, temp=4.0, weather=1),
        report(3, temp=NAN, weather=None),
        report(4, "6-1-2024 8:00", temp=12.0),
        report(5, "7-1-2024 8:00", temp=None),
        report(6, temp=None, city_id=2),
    ]
    imputed = result(preparation.fill_missing_values, rental_history=history)
    assert [(*row[:3], row[-1]) for row in imputed[2:]] == [
        (3, 1, 3.0, 2),
        (4, 2, 12.0, 0),
        (5, 2, 6.0, 1),
        (6, 2, None, 0),
    ]


def test_coverage_counts_each_requested_slot_once(result):
    requests = [make_request(hour, f"5-1-2025 {hour}:00") for hour in (8, 9, 10)]
    requests += [make_request(11, "1/5/2025 8:00"), make_request(12, "never")]
    forecasts = [
        forecast(1),
        forecast(2, written_at=january_datetime(3)),
        forecast(3, NINE),
    ]
    forecasts.append(forecast(4, TEN, count=NAN, written_at=january_datetime(4)))
    coverage = result(
        accuracy.forecast_coverage, forecast_requests=requests, forecast_log=forecasts
    )
    assert coverage == [(1, date(2025, 1, 5), 3, 1, 1, 1, january_datetime(3))]


def test_schema_inference_picks_narrowest_type_that_fits_all_values(result):
    csv_lines = [
        "a,b,c,d,e",
        "1,1,1,2024-01-01 00:00:00,",
        "-2,3000000000,2.5,,",
        "too,short",
    ]
    rows = [
        dict(zip(UPLOAD_LINES_SCHEMA, (7, n, "train", text)))
        for n, text in enumerate(csv_lines, 1)
    ]
    assert result(uploads.infer_file_schemas, upload_lines=rows) == [
        (7, 1, "a", "int", 2, 0),
        (7, 2, "b", "bigint", 2, 0),
        (7, 3, "c", "double", 2, 0),
        (7, 4, "d", "timestamp", 1, 1),
        (7, 5, "e", "string", 0, 2),
    ]


def test_delays_use_calendar_days_and_distinguish_corrections_from_duplicates(result):
    history = [
        *[report(1, "5-1-2025 8:00", loaded_at=january_datetime(5, 23))] * 2,
        report(2, "5-1-2025 23:00", loaded_at=january_datetime(6)),
        report(3, "1/5/2025 23:00", loaded_at=january_datetime(9)),
    ]
    assert result(profiling.report_delays, rental_history=history) == [
        (0, 1, 0, 0),
        (1, 1, 1, 4),
    ]


def test_retried_batch_is_not_counted_as_revision(result):
    forecasts = [
        forecast(1, EIGHT, count=10.0),
        forecast(2, EIGHT, count=4.0, batch_id=2, written_at=january_datetime(2)),
        forecast(3, NINE, count=10.0),
        forecast(4, NINE, count=12.0, batch_id=2, written_at=january_datetime(2)),
        forecast(5, TEN, count=10.0),
        forecast(6, TEN, count=99.0, written_at=january_datetime(2)),
    ]
    assert result(accuracy.forecast_revisions, forecast_log=forecasts) == [
        ("old", 3, 2, -2.0, 4.0)
    ]


def test_station_with_only_invalid_reports_has_no_history(result):
    history = [report(1), report(2, station_id=11, weather=9)]
    requests = [make_request(1), *[make_request(2, station_id=11)] * 2]
    requests += [make_request(3, station_id=12), make_request(4, station_id=12)]
    tables = {"rental_history": history, "forecast_requests": requests}
    assert result(profiling.stations_without_history, **tables) == [(11, 1), (12, 2)]


def test_forecasts_are_deduplicated_per_lead_time(result):
    forecasts = [
        forecast(1, count=90.0, written_at=january_datetime(3, 1)),
        forecast(2, count=17.0, written_at=january_datetime(3, 23)),
        forecast(3, NINE, written_at=january_datetime(3)),
        forecast(4, count=22.0, written_at=january_datetime(6)),
        forecast(5, NINE, written_at=january_datetime(5)),
    ]
    outlooks = list(map(as_outlook, forecasts))
    tables = {"rental_history": [report(1, "5-1-2025 8:00")], "outlook_log": outlooks}
    assert result(accuracy.forecast_error_by_lead_time, **tables) == [
        ("old", -1, 1, 1, 2.0, 2.0, 2.0),
        ("old", 0, 1, 0, None, None, None),
        ("old", 2, 2, 1, 3.0, 3.0, -3.0),
    ]
