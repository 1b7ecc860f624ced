"""Corpus reports: each applies one operator to a whole table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from spokecast.llm import (
    decontamination,
    html_text,
    licenses,
    pieces,
    quality,
    simhash,
    spans,
    substring_dedup,
    suffix_dedup,
    toxicity,
)

# The licence report counts exact matches of these phrases.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _listed(values: Column | str) -> Column:
    return concat_ws(",", array_sort(array_distinct(values)))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's exact `BASE_PHRASES` matches and all notices, including fuzzy ones."""
    scanned = licenses.scan_licenses(read_table(spark, tables, "documents"))
    base_matches = F.filter(
        "notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        _listed(base_matches["label"]).alias("base_labels"),
        _listed("licenses").alias("labels"),
        col("license_score").alias("score"),
        to_json("notices").alias("notices"),
    )


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap, in words, and the items it matches."""
    docs, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        spans.total_span_length("hit_spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[0-9a-z\x{80}-\x{10FFFF}]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, size, unnest([
        {'place': i, 'phrase': array_to_string(words[i + 1:i + size], ' ')}
        FOR i IN range(len(words) - size + 1)], recursive := true)
    FROM texts JOIN sizes ON doc_id IS NOT NULL OR size = least(len(words), 10)
), hits AS (
    SELECT own.doc_id, item.item_id::VARCHAR AS item, own.place + unnest(range(own.size)) AS word
    FROM windows own JOIN windows item USING (phrase)
    WHERE own.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's counts and whether it meets its language and source thresholds."""
    return quality.evaluate_quality(read_table(spark, tables, "documents")).select(
        "doc_id",
        *(name for name in quality.COUNT_COLUMNS if name != "n_lines"),
        "base_failed",
        "kept",
        _listed("failed_signals").alias("failed_signals"),
    )


def repeated_words_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words removed from each document as 50-word repeats, and hash the remainder."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, tables, "documents")
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        spans.total_span_length("removed_spans").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("removed_spans").cast("long").alias("n_spans"),
    )


REPEATED_WORDS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, sha256(array_to_string(list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING), ' ')) AS key
    FROM words
), repeats AS (
    SELECT *, place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY key) < doc_id AS repeated
    FROM windows
), marked AS (
    SELECT *,
        bool_or(repeated) OVER (in_order ROWS 49 PRECEDING) AS removed,
        bool_or(repeated) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS continues
    FROM repeats WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and the minimum id in its group."""
    grouped = simhash.group_near_duplicates(read_table(spark, tables, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return grouped.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def repeated_bytes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the bytes removed from each document as 100-byte repeats, and hash the remainder."""
    with_repeats = suffix_dedup.find_repeats(read_table(spark, tables, "documents"))
    return suffix_dedup.with_kept_bytes(with_repeats).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        spans.total_span_length("repeated_spans").alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with a calibrated toxicity model trained without the holdout labels."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.filter(~toxicity.is_holdout()))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id",
        toxicity.is_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the visible text of each web page, with its layout."""
    extracted = html_text.extract_text(read_table(spark, tables, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's SentencePiece ids and whether they decode to the original text."""
    encoded = pieces.encode_pieces(read_table(spark, tables, "documents"), verify=True)
    n_pieces = size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select("doc_id", "piece_ids", n_pieces, "round_trip")
