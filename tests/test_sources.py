"""Test reading CSV files, upload folders and topics."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from spokecast.functions.text import strip_byte_order_mark
from spokecast.jobs.uploads import classified_uploads, load_uploads
from spokecast.operators.uploads import classify_lines, with_headers
from spokecast.sources.tables import (
    REPLAY_BYTES_CONF_KEY,
    rental_history,
    read_table_as_stream,
    upload_lines,
)
from spokecast.sources.upload_files import (
    number_lines,
    read_raw_lines,
    restore_files,
    with_positions,
)
from spokecast.streaming.runner import StreamRun
from tests.helpers import HEADER, collect_column, make_csv_line, collect_rows


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spokecast.sources.upload_files.RUN_LINES", 25)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    for name in ("a.csv", "b.csv"):
        csv_lines = [
            f"{HEADER},count",
            *(f"{make_csv_line()},{line_no}" for line_no in range(2, 400)),
        ]
        (tmp_path / name).write_text("\n".join(csv_lines))
    raw_lines = read_raw_lines(session, str(tmp_path))

    with classified_uploads(raw_lines, "train") as lines:
        assert raw_lines.select("file_block_start").distinct().count() > 3
        assert lines.select("file_id").distinct().count() == 2
        numbered_rows = collect_rows(
            lines.filter("status = 'loadable'"), "line_no", "count"
        )
    assert numbered_rows == [
        (line_no, line_no) for line_no in range(2, 400) for _ in "ab"
    ]


def test_large_upload_is_restored_in_chunks_and_read_as_one_file(
    spark, awkward_tables, tmp_path
):
    stored_lines = upload_lines(spark, awkward_tables).filter("file_id = 0")
    restore_files(with_headers(stored_lines), str(tmp_path), piece_lines=40)

    lines = number_lines(with_positions(read_raw_lines(spark, str(tmp_path))), "train")

    def collect_non_empty_lines(df):
        text_without_bom = strip_byte_order_mark(col("line_text"))
        return collect_rows(
            df.filter("line_text <> ''").select("line_no", text_without_bom)
        )

    assert len(list(tmp_path.glob("file_id=0/first_line=*"))) > 3
    assert classify_lines(lines).filter("status = 'header'").count() == 1
    assert collect_non_empty_lines(lines) == collect_non_empty_lines(stored_lines)


def test_rejected_files_and_malformed_lines_are_quarantined_with_raw_text(
    settings, tmp_path
):
    folder = tmp_path / "uploads" / "train"
    folder.mkdir(parents=True)
    (folder / "good.csv").write_text(
        f"{HEADER},count\n{make_csv_line()},3\n\n{make_csv_line()},x\n{make_csv_line()}\n"
    )
    (folder / "unlabelled.csv").write_text(f"{HEADER}\n{make_csv_line()}\n")

    loaded = load_uploads(str(folder.parent), "train", settings)

    assert collect_column(loaded, "count") == [3]
    quarantine = settings.quarantine("train_uploads").read()
    assert collect_rows(quarantine, "line_no", "line_text", "reason") == [
        (1, HEADER, "header lacks count"),
        (2, make_csv_line(), "header lacks count"),
        (4, f"{make_csv_line()},x", "count: bad_number"),
        (5, make_csv_line(), "wrong number of fields"),
    ]


@pytest.mark.parametrize(("limit", "sizes"), [(1, [250] * 4), (10**6, [1000])])
def test_table_stream_respects_byte_limit_per_micro_batch(
    spark, tmp_path, limit, sizes
):
    spark.range(1000, numPartitions=4).write.parquet(f"{tmp_path}/ids.parquet")
    session = spark.newSession()
    session.conf.set(REPLAY_BYTES_CONF_KEY, limit)
    run = StreamRun(f"{tmp_path}/checkpoint", drain=True)
    query = run.into_folder(
        read_table_as_stream(session, str(tmp_path), "ids"), f"{tmp_path}/copy"
    )
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == sizes
