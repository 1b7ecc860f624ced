"""Queries on uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokecast.jobs.uploads import forecast_uploads, load_uploads
from spokecast.operators import uploads
from spokecast.operators.frames import cached
from spokecast.operators.splits import split_by_range
from spokecast.operators.uploads import SCORING_FOLDER, TRAINING_FOLDER
from spokecast.plans import sql_fragments as sql
from spokecast.plans.catalog import CONDITIONS_DDL, returns
from spokecast.plans.rehearsal import create_isolated_settings
from spokecast.schema import CONDITIONS, NUMERIC_COLUMNS, RECORD_SCHEMA
from spokecast.sources.tables import upload_lines
from spokecast.sources.upload_files import restore_files, stream_raw_lines
from spokecast.storage.workspace import materialise
from spokecast.streaming.intake import SCORING_FILES, start_loading_files
from spokecast.streaming.runner import StreamRun

_LINES_WITH_HEADERS = r"""(
    WITH lines AS (
        SELECT *, [
            CASE WHEN regexp_full_match(field, '"[^"]*",') THEN field[2:-3] ELSE field[:-2] END
            FOR field IN regexp_extract_all(text || ',', '("[^"]*"|[^,]*),')
        ] AS fields
        FROM (SELECT *, regexp_replace(line_text, '^\x{FEFF}', '') AS text FROM upload_lines)
    ), headers AS (
        SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1
    )
    SELECT file_id, line.line_no, header.folder, line.fields, header.fields AS names,
        line.line_no = header.line_no AS is_header,
        line.text <> header.text AND NOT regexp_full_match(line.text, ' *') AS is_data
    FROM lines line JOIN headers header USING (file_id)
)"""

_FIELD_TEXTS = ", ".join(
    f"CASE WHEN '{name}' IN needed THEN nullif(fields[list_position(known, '{name}')], '') END"
    f" AS {name}_text"
    for name in RECORD_SCHEMA
)
_FIELD_VALUES = ", ".join(
    f"{sql.parse_number_sql(f'{name}_text', RECORD_SCHEMA[name])} AS {name}"
    for name in NUMERIC_COLUMNS
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in NUMERIC_COLUMNS
)

_CLASSIFIED_LINES = f"""(
    WITH named AS (
        SELECT *,
            [CASE WHEN regexp_full_match(name, '[A-Za-z]*') THEN lower(name) END FOR name IN names]
                AS known,
            [name FOR name IN {list(RECORD_SCHEMA)} IF name <> 'count' OR folder = 'train'] AS needed
        FROM {_LINES_WITH_HEADERS}
    ), typed AS (
        SELECT *, {_FIELD_VALUES},
            [name FOR name IN needed IF NOT list_contains(known, name)] AS missing
        FROM (SELECT *, {_FIELD_TEXTS} FROM named)
    )
    SELECT *, CASE
        WHEN is_header THEN 'header' WHEN NOT is_data THEN 'skipped'
        WHEN len(missing) > 0 THEN 'refused'
        WHEN len(fields) <> len(names) OR {_HAS_INVALID_NUMBER} THEN 'malformed' ELSE 'loadable'
    END AS status
    FROM typed
)"""


def _read_folder_lines(folder: str, spark: SparkSession, tables: str) -> DataFrame:
    lines = uploads.with_headers(upload_lines(spark, tables))
    return lines.filter(col("folder") == folder)


@returns("file_id bigint, line_no bigint, datetime string", CONDITIONS_DDL, "count int")
def load_training_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load the training uploads from a folder of CSV files whose headers may differ."""
    settings = create_isolated_settings(spark, "load-training")
    root = settings.path("uploads")
    restore_files(
        _read_folder_lines(TRAINING_FOLDER, spark, tables), f"{root}/{TRAINING_FOLDER}"
    )
    return load_uploads(root, TRAINING_FOLDER, settings)


TRAINING_FILE_RECORDS_SQL = f"""
SELECT file_id, line_no, datetime_text AS datetime, {", ".join(NUMERIC_COLUMNS)}
FROM {_CLASSIFIED_LINES} WHERE folder = 'train' AND status = 'loadable'
"""


@returns("file_id bigint, line_no bigint, datetime timestamp_ntz", CONDITIONS_DDL)
def load_scoring_files(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the scoring uploads from a watched folder in two runs, loading each file once."""
    settings = create_isolated_settings(spark, "load-scoring")
    inbox = settings.path("inbox")
    run = StreamRun(settings.checkpoint("inbox"), drain=True)
    with cached(_read_folder_lines(SCORING_FOLDER, spark, tables)) as lines:
        for batch_df in split_by_range(lines, "file_id", 2):
            restore_files(batch_df, inbox)
            start_loading_files(
                stream_raw_lines(spark, inbox), settings, run
            ).awaitTermination()
    return settings.table(SCORING_FILES).read()


SCORING_FILE_RECORDS_SQL = f"""
SELECT file_id, line_no, {sql.parse_timestamp_sql("datetime_text")} AS datetime, {", ".join(CONDITIONS)}
FROM {_CLASSIFIED_LINES} WHERE folder = 'test' AND status = 'loadable'
"""


@returns("file_id bigint, line_no bigint, datetime timestamp_ntz, count double")
def forecast_from_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the uploaded training files, score the scoring files, and return the forecasts."""
    settings = create_isolated_settings(spark, "forecast-uploads")
    root = settings.path("uploads")
    lines_with_headers = uploads.with_headers(upload_lines(spark, tables))
    lines = materialise(
        lines_with_headers.select("folder", "file_id", "line_no", "line_text")
    )
    for folder in (TRAINING_FOLDER, SCORING_FOLDER):
        restore_files(lines.filter(col("folder") == folder), f"{root}/{folder}")
    return forecast_uploads(root, settings)


@returns(
    "file_id bigint, folder string, missing_columns string, n_lines bigint",
    "n_skipped bigint, n_refused bigint, n_malformed bigint, n_loadable bigint",
)
def audit_uploaded_files(spark: SparkSession, tables: str) -> DataFrame:
    """Count each upload's lines by status: loadable, malformed, skipped or refused."""
    lines = uploads.with_headers(upload_lines(spark, tables))
    return uploads.audit_files(uploads.classify_lines(lines))


UPLOAD_AUDIT_SQL = f"""
SELECT file_id, folder, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    count(*) - 1 AS n_lines,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'refused') AS n_refused,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (status = 'loadable') AS n_loadable
FROM {_CLASSIFIED_LINES} GROUP BY file_id, folder, missing
"""


@returns(
    "file_id bigint, column_no int, column_name string, data_type string",
    "n_values bigint, n_empty bigint",
)
def infer_file_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the column names and types of every upload from all of its lines."""
    return uploads.infer_schemas(uploads.with_headers(upload_lines(spark, tables)))


FILE_SCHEMAS_SQL = f"""
WITH cells AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name,
        unnest(fields) AS field, is_data
    FROM {_LINES_WITH_HEADERS} WHERE len(fields) = len(names)
), marked AS (SELECT *, is_data AND field <> '' AS is_value FROM cells)
SELECT file_id, column_no, column_name, CASE
        WHEN bool_and({sql.parse_number_sql("field", "int")} IS NOT NULL) FILTER (is_value) THEN 'int'
        WHEN bool_and({sql.parse_number_sql("field", "bigint")} IS NOT NULL) FILTER (is_value)
            THEN 'bigint'
        WHEN bool_and({sql.parse_number_sql("field", "double")} IS NOT NULL) FILTER (is_value)
            THEN 'double'
        WHEN bool_and(field LIKE '%:%:%' AND {sql.parse_timestamp_sql("field")} IS NOT NULL) FILTER (is_value)
            THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    count(*) FILTER (is_value) AS n_values, count(*) FILTER (is_data AND field = '') AS n_empty
FROM marked GROUP BY file_id, column_no, column_name
"""
