"""DuckDB SQL fragments for parsing and cleaning, shared by the `*_SQL` constants."""

from spokecast.schema import CONDITIONS, RECORD_SCHEMA


def parse_timestamp_sql(expr: str) -> str:
    """Build a SQL expression that parses `expr` as a timestamp, or null if it is invalid."""

    def make_timestamp_sql(*positions: int) -> str:
        parts = f"regexp_extract_all({expr} || ':0', '[0-9]+')"
        year, month, day, hour, minute, second = (
            f"{parts}[{pos}]::INT" for pos in positions
        )
        in_range = f"{year} > 0 AND {hour} < 24 AND {second} < 60"
        timestamp = (
            f"make_timestamp({year}, {month}, {day}, {hour}, {minute}, {second})"
        )
        return f"try(CASE WHEN {in_range} THEN {timestamp} END)"

    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d\d?-\d\d?-\d{{1,4}} \d\d?:\d\d?')
            THEN {make_timestamp_sql(3, 2, 1, 4, 5, 6)}
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{1,4}} \d\d?:\d\d?')
            THEN {make_timestamp_sql(3, 1, 2, 4, 5, 6)}
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN {make_timestamp_sql(1, 2, 3, 4, 5, 6)}
    END"""


def parse_number_sql(expr: str, dtype: str) -> str:
    """Build a SQL expression that parses `expr` as numeric `dtype`, or null if it is invalid."""
    if dtype != "double":
        return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try({expr}::{dtype}) END"
    trimmed = rf"trim({expr}, e' \t\r\n')"
    is_numeric = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(try({trimmed}::DOUBLE)) THEN try({trimmed}::DOUBLE) END"


def with_parsed_datetime_sql(table: str) -> str:
    """Build a subquery that parses `datetime` in `table`; unparseable values become null."""
    return f"(SELECT * REPLACE ({parse_timestamp_sql('datetime')} AS datetime) FROM {table})"


def unpivot_sql(table: str, columns: tuple[str, ...]) -> str:
    """Build a subquery that unpivots `columns`, adding `column_name` and `value` to each row."""
    selects = (
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value, * FROM {table}"
        for c in columns
    )
    return f"({' UNION ALL '.join(selects)})"


CONDITION_NAMES = f"(SELECT unnest({list(CONDITIONS)}) AS column_name)"

PARSED_HISTORY = with_parsed_datetime_sql("rental_history")

VALID_HISTORY = f"""(
    SELECT * FROM {PARSED_HISTORY}
    WHERE datetime IS NOT NULL AND season BETWEEN 1 AND 4 AND weather BETWEEN 1 AND 4
      AND holiday IS NOT NULL AND workingday IS NOT NULL AND humidity IS NOT NULL
      AND count IS NOT NULL AND isfinite(temp) AND isfinite(atemp) AND isfinite(windspeed)
)"""

LATEST_REPORTS = f"""(
    SELECT * FROM {PARSED_HISTORY} WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, datetime ORDER BY loaded_at DESC, record_id DESC) = 1
)"""

ACTUALS = f"(SELECT * FROM {LATEST_REPORTS} WHERE count IS NOT NULL)"

VALID_FORECASTS = (
    "(SELECT * FROM forecast_log WHERE datetime IS NOT NULL AND isfinite(count))"
)


def latest_forecasts_by(keys: str) -> str:
    """Build a subquery that selects the most recently written valid forecast per `keys` group."""
    return f"""(
        SELECT * FROM {VALID_FORECASTS}
        QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY written_at DESC, forecast_id DESC) = 1
    )"""


FEATURE_ARRAY = """[
    holiday, workingday, temp, atemp, humidity, windspeed,
    0, (season = 1)::INT, (season = 2)::INT, (season = 3)::INT,
    0, (weather = 1)::INT, (weather = 2)::INT, (weather = 3)::INT,
    year(datetime), month(datetime), day(datetime), hour(datetime), minute(datetime)
]::DOUBLE[]"""

# The cast escapes bytes outside printable ASCII. Of those, only whitespace can be valid.
BODY_FIELDS = r"""string_split(
    replace(replace(replace(body::VARCHAR, '\x09', e'\t'), '\x0A', e'\n'), '\x0D', e'\r'), ',')"""

_MESSAGE_NUMBERS = ", ".join(
    f"{parse_number_sql(f'fields[{pos}]', RECORD_SCHEMA[name])} AS {name}"
    for pos, name in enumerate(CONDITIONS, start=2)
)

PARSED_MESSAGES = f"""(
    SELECT *, CASE
        WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
        WHEN len(fields) < 9 THEN 'too_few_fields'
        WHEN {" OR ".join(f"{name} IS NULL" for name in CONDITIONS)} THEN 'bad_number'
        WHEN datetime IS NULL THEN 'bad_datetime'
        WHEN season NOT BETWEEN 1 AND 4 OR weather NOT BETWEEN 1 AND 4 THEN 'unknown_code'
    END AS reason
    FROM (
        SELECT *, {parse_timestamp_sql("fields[1]")} AS datetime, {_MESSAGE_NUMBERS}
        FROM (SELECT *, {BODY_FIELDS} AS fields FROM feed_messages)
    )
)"""
