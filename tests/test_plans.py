"""Test the physical plan properties that determine whether an operator scales on a large cluster."""

import re

import pytest

from spokecast.ml.features import with_feature_array
from spokecast.operators import accuracy, demand, messages, quality, uploads
from spokecast.operators.imputation import fill_weather
from spokecast.operators.latest import latest_attempts
from spokecast.operators.records import unusable_records, usable_records
from spokecast.sources import tables

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
HUGE_METHOD_BYTES = 8000

OPERATORS = {
    "calendar": (demand.by_calendar_part, tables.rental_history),
    "hourly profile": (demand.hourly_profile, tables.rental_history),
    "monthly growth": (demand.monthly_growth, tables.rental_history),
    "rolling week": (demand.rolling_week, tables.rental_history),
    "peak hours": (demand.peak_hours, tables.rental_history),
    "gaps": (quality.station_gaps, tables.rental_history),
    "spikes": (quality.count_spikes, tables.rental_history),
    "weather fills": (fill_weather, tables.rental_history),
    "unusable records": (unusable_records, tables.rental_history),
    "features": (
        lambda df: with_feature_array(usable_records(df)),
        tables.rental_history,
    ),
    "last attempts": (latest_attempts, tables.forecast_log),
    "accuracy": (
        accuracy.accuracy_by_model,
        tables.forecast_log,
        tables.rental_history,
    ),
    "skill": (accuracy.skill_by_model, tables.forecast_log, tables.rental_history),
    "ranking": (
        accuracy.rank_models_by_city,
        tables.forecast_log,
        tables.rental_history,
    ),
    "coverage": (accuracy.coverage, tables.forecast_requests, tables.forecast_log),
    "messages": (messages.parse_messages, tables.feed_messages),
    "lines": (
        lambda df: uploads.classify_lines(uploads.with_headers(df)),
        tables.upload_lines,
    ),
    "types": (
        lambda df: uploads.infer_schemas(uploads.with_headers(df)),
        tables.upload_lines,
    ),
}


@pytest.fixture(scope="module")
def large_session(spark):
    """Return a session with auto-broadcast joins and AQE disabled, for static large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture
def plan_of(large_session, small_tables, capsys):
    def explain_plan(operator, *readers, mode="formatted"):
        operator(*(read(large_session, small_tables) for read in readers)).explain(mode)
        return capsys.readouterr().out

    return explain_plan


@pytest.mark.parametrize("name", OPERATORS)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan_of, name):
    forbidden_pattern = "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython"
    assert not re.findall(forbidden_pattern, plan_of(*OPERATORS[name]))


@pytest.mark.parametrize(
    "name", ["unusable records", "features", "messages", "lines", "types"]
)
def test_parsing_codegen_stays_below_jit_method_size_limit(plan_of, name):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(*OPERATORS[name], mode="codegen")
    )
    assert max(map(int, method_sizes)) < HUGE_METHOD_BYTES


def test_text_is_parsed_once_across_validation_checks(plan_of):
    def parse_valid_messages(df):
        return messages.filter_valid_messages(messages.parse_messages(df))

    assert plan_of(usable_records, tables.rental_history).count("RLIKE") == 3
    assert plan_of(unusable_records, tables.rental_history).count("RLIKE") == 3
    assert plan_of(parse_valid_messages, tables.feed_messages).count("split(") == 1


def test_category_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(usable_records, tables.rental_history)
    )
    assert "In(season, [1,2,3,4])" in pushed_filters


def test_calendar_report_reads_two_columns_and_shuffles_once(plan_of):
    plan = plan_of(*OPERATORS["calendar"])
    assert "ReadSchema: struct<datetime:string,count:int>" in plan
    assert plan.count(") Exchange") == 1


@pytest.mark.parametrize(
    "name, scans", [("lines", 2), ("last attempts", 2), ("weather fills", 1)]
)
def test_hot_key_detection_adds_no_extra_scan(plan_of, name, scans):
    assert plan_of(*OPERATORS[name]).count(") Scan parquet") == scans
