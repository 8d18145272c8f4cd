"""Zipped event exports in a folder: long fields, damaged archives and limits."""

import zipfile

import pytest

from offerlens.sinks import append_table, existing_table
from offerlens.sources import folders


def test_rows_and_unreadable_files(spark, tmp_path):
    long = "x" * 200_000
    for name, text in (("a.zip", f"1\t{long}\n2\t\n"), ("b.zip", "3\tb\n"), ("empty.zip", "")):
        with zipfile.ZipFile(tmp_path / name, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("rows.csv", text)
    # Corrupted on purpose: one archive is cut off, one is no archive at all.
    (tmp_path / "cut.zip").write_bytes((tmp_path / "a.zip").read_bytes()[:100])
    (tmp_path / "text.zip").write_text("not an archive")

    rows = {(r.file, r.row_no): r.fields for r in folders.read_event_archives(spark, str(tmp_path)).collect()}
    assert rows == {("a.zip", 0): ["1", long], ("a.zip", 1): ["2", ""], ("b.zip", 0): ["3", "b"]}
    assert folders.read_event_archives(spark, str(tmp_path), limit=1).count() == 2
    files = spark.read.format("binaryFile").load(str(tmp_path)).selectExpr("substring_index(path, '/', -1) file", "content")
    lost = {r.file: r.error for r in folders.unreadable_archives(files).collect()}
    assert set(lost) == {"cut.zip", "text.zip"} and all(lost.values())


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert existing_table(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    # Corrupted on purpose.
    (tmp_path / "broken" / "part.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        existing_table(spark, str(tmp_path / "broken"))
    append_table(spark.range(3), str(tmp_path / "new"))
    assert existing_table(spark, str(tmp_path / "new")).count() == 3
