"""Column expressions for decoding bytes and splitting lines into fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    split,
    substr,
    translate,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Matches one field and its trailing comma. An opening quote is consumed only if its closing quote
# ends the field. The group then captures the quoted content; otherwise it captures up to the comma.
CSV_FIELD_PATTERN = r'\G(?:"(?=[^"]*+",))?((?<=")[^"]*+|[^,]*+)"?,'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only; `lower` would also convert the Kelvin sign to "k"."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to a file."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, stripping enclosing quotes.

    `from_csv` requires a fixed schema and hides field count mismatches.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ",", -1))
