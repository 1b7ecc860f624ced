"""Parse uploaded CSV files line by line, using each file's own header.

Uploads differ in column order, case and count, whereas Spark's CSV reader applies one schema to
all files. Each line is therefore joined to its file's parsed header and then read by position.
A file never has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    bit_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    transform,
    trim,
    when,
)

from spokecast.functions.datetimes import is_year_first
from spokecast.functions.numbers import parse_number
from spokecast.functions.text import ascii_lower, split_csv_line, strip_byte_order_mark
from spokecast.operators.frames import with_columns_evaluated_once
from spokecast.operators.skew import salted_join
from spokecast.schema import NUMERIC_COLUMNS, RECORD_SCHEMA, UNLABELLED_RECORD_SCHEMA

# Only files in the training folder require the label column.
TRAINING_FOLDER, SCORING_FOLDER = "train", "test"

# Column types from narrowest to widest, each mapped to its bit in the compatible-type mask.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def parse_headers(headers: DataFrame) -> DataFrame:
    """Add each file's column layout to its `folder`, `header_no` and `header_text`.

    `names` holds the raw header fields. `positions` holds the zero-based index of each record
    column required for the folder, in record schema order, with -1 for `missing_columns`.
    """
    text = strip_byte_order_mark(col("header_text"))
    lowercase_names = split_csv_line(ascii_lower(text))
    is_training = col("folder") == TRAINING_FOLDER
    required = when(is_training, lit(list(RECORD_SCHEMA))).otherwise(
        lit(list(UNLABELLED_RECORD_SCHEMA))
    )
    positions = transform(
        required, lambda name: array_position(lowercase_names, name).cast("int") - 1
    )
    return headers.withColumns(
        {
            "header_text": text,
            "names": split_csv_line(text),
            "positions": positions,
            "missing_columns": array_join(array_except(required, lowercase_names), ","),
        }
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Join each line to the `parse_headers` output for its file's lowest-numbered line."""
    header_candidate = struct(
        col("line_no").alias("header_no"),
        "folder",
        col("line_text").alias("header_text"),
    )
    files = lines.groupBy("file_id").agg(
        F.min(header_candidate).alias("top"), count("*").alias("n_lines")
    )
    headers = parse_headers(files.select("file_id", "top.*", "n_lines"))
    raw_lines = lines.select("file_id", "line_no", "line_text")
    return salted_join(
        raw_lines, headers, ["file_id"], spread_by=["line_no"], counted_in="n_lines"
    )


def _is_header() -> Column:
    return col("line_no") == col("header_no")


def _matches_header_field_count() -> Column:
    return array_size("fields") == array_size("names")


def _with_fields(lines_with_headers: DataFrame) -> DataFrame:
    """Add `fields`, which is null for the header, repeated headers and blank lines."""
    text = strip_byte_order_mark(col("line_text"))
    is_data = (trim(text) != "") & (text != col("header_text"))
    return with_columns_evaluated_once(
        lines_with_headers, {"fields": when(is_data, split_csv_line(text))}
    )


def _with_record(lines_with_fields: DataFrame) -> DataFrame:
    """Add each record column as a typed value, along with its raw text in `<name>_text`."""
    raw_columns = {
        f"{name}_text": get("fields", get("positions", index))
        for index, name in enumerate(RECORD_SCHEMA)
    }
    typed_columns = {
        name: parse_number(col(f"{name}_text"), RECORD_SCHEMA[name])
        for name in NUMERIC_COLUMNS
    }
    typed_columns["datetime"] = when(col("datetime_text") != "", col("datetime_text"))
    return with_columns_evaluated_once(
        with_columns_evaluated_once(lines_with_fields, raw_columns), typed_columns
    )


def _malformed_reason() -> Column:
    """Return the reason a data line is malformed, or null for well-formed and non-data lines."""
    reason = when(~_matches_header_field_count(), "wrong number of fields")
    for name in NUMERIC_COLUMNS:
        parse_failed = col(name).isNull() & (col(f"{name}_text") != "")
        reason = reason.when(parse_failed, f"{name}: bad_number")
    return reason


def classify_lines(lines_with_headers: DataFrame) -> DataFrame:
    """Parse each line into a typed record with a `status` and, if rejected, a `reason`.

    The status is `header` for the header line, `skipped` for a blank line or repeated header,
    `refused` if the file lacks a required column, `malformed` for a wrong field count or an
    unparseable number, and `loadable` otherwise. Empty fields become null. Datetimes and category
    codes are not validated here. Only rejected lines retain their `line_text`.
    """
    missing_columns = col("missing_columns")
    parse_error = col("fault")
    status = (
        when(_is_header(), "header")
        .when(col("fields").isNull(), "skipped")
        .when(missing_columns != "", "refused")
        .when(parse_error.isNotNull(), "malformed")
        .otherwise("loadable")
    )
    reason = when(
        missing_columns != "", concat(lit("header lacks "), missing_columns)
    ).otherwise(parse_error)
    records = _with_record(_with_fields(lines_with_headers))
    return with_columns_evaluated_once(records, {"fault": _malformed_reason()}).select(
        "file_id",
        "line_no",
        "folder",
        missing_columns,
        when(reason.isNotNull(), col("line_text")).alias("line_text"),
        status.alias("status"),
        reason.alias("reason"),
        *RECORD_SCHEMA,
    )


def select_loadable_records(classified_lines: DataFrame) -> DataFrame:
    """Return typed records for the loadable lines, with `datetime` still a string."""
    return classified_lines.filter(col("status") == "loadable").select(
        "file_id", "line_no", *RECORD_SCHEMA
    )


def select_rejected_lines(classified_lines: DataFrame) -> DataFrame:
    """Return malformed lines and all lines of refused files, with their text and reason."""
    rejected_lines = classified_lines.filter(col("reason").isNotNull())
    return rejected_lines.select("file_id", "line_no", "line_text", "status", "reason")


def audit_files(classified_lines: DataFrame) -> DataFrame:
    """Count the lines after each file's header, in total and by status."""
    status = col("status")
    status_counts = [
        count_if(status == name).alias(f"n_{name}")
        for name in ("skipped", "refused", "malformed", "loadable")
    ]
    return classified_lines.groupBy("file_id", "folder", "missing_columns").agg(
        count_if(status != "header").alias("n_lines"), *status_counts
    )


def infer_schemas(lines_with_headers: DataFrame) -> DataFrame:
    """Return each file's column names and narrowest types, inferred from all its data lines.

    Lines whose field count differs from the header's are ignored. Columns with no values default
    to string.
    """
    field = col("field")
    # Include the header row (with null fields) so that a file with no data still lists its columns.
    cells = (
        _with_fields(lines_with_headers)
        .filter(_is_header() | _matches_header_field_count())
        .select("file_id", "fields", posexplode("names").alias("place", "column_name"))
        .withColumns({"column_no": col("place") + 1, "field": get("fields", "place")})
    )
    type_mask = bit_and(when(field != "", _compatible_type_mask(field)))
    compatible_types = [
        when(type_mask.bitwiseAND(bit) > 0, dtype) for dtype, bit in TYPE_BITS.items()
    ]
    return cells.groupBy("file_id", "column_no", "column_name").agg(
        coalesce(*compatible_types, lit("string")).alias("data_type"),
        count_if(field != "").alias("n_values"),
        count_if(field == "").alias("n_empty"),
    )


def _compatible_type_mask(field: Column) -> Column:
    int_bit, bigint_bit, double_bit, timestamp_bit = TYPE_BITS.values()
    bigint_value = parse_number(field, "bigint")
    # Null unless the field parses as a bigint, so the slower checks only run on other fields.
    integer_mask = bigint_value.between(-(2**31), 2**31 - 1).cast(
        "int"
    ) * int_bit + (bigint_bit | double_bit)
    return coalesce(
        integer_mask,
        when(parse_number(field, "double").isNotNull(), double_bit),
        when(is_year_first(field), timestamp_bit),
        lit(0),
    )
