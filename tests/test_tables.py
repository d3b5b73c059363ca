"""Tests for overwrites, replays and failure recovery in catalog tables, versioned folders and batch folders."""

import pytest
from pyspark.sql.functions import col, lit

from shelfmark.operators.changes import upsert_rows
from shelfmark.sources.filesystem import Location
from shelfmark.sources.folders import (
    Version,
    get_current_version,
    next_version_folder,
    read_batches,
    write_batch,
)
from shelfmark.sources.tables import overwrite_table
from tests.support import collect_dicts, collect_tuples


def refuse():
    raise ValueError("not accepted")


def test_overwrite_adds_new_columns_and_keeps_existing_ones(spark, database):
    overwrite_table(spark.sql("SELECT 1 AS id, 'x' AS old"), f"{database}.t")
    assert (
        overwrite_table(spark.sql("SELECT 2 AS id, true AS new"), f"{database}.t") == 1
    )
    assert collect_tuples(spark.sql(f"SELECT id, old, new FROM {database}.t")) == [
        (2, None, True)
    ]


def test_column_type_change_is_rejected_and_table_is_unchanged(spark, database):
    overwrite_table(spark.sql("SELECT 1 AS id"), f"{database}.t")
    with pytest.raises(ValueError, match="can't become string"):
        overwrite_table(spark.sql("SELECT 'one' AS id"), f"{database}.t")
    assert collect_tuples(spark.table(f"{database}.t")) == [(1,)]


def test_failed_initial_write_can_be_retried(spark, database):
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        overwrite_table(failing_df, f"{database}.t")
    assert spark.table(f"{database}.t").count() == 0
    assert (
        overwrite_table(spark.range(8), f"{database}.t")
        == spark.table(f"{database}.t").count()
        == 8
    )


@pytest.mark.parametrize("layout", ["", "PARTITIONED BY (part)"])
def test_failed_overwrite_preserves_rows_and_schema(spark, database, tmp_path, layout):
    table = f"{database}.t"
    spark.sql(
        f"CREATE TABLE {table} (id bigint, part int) USING parquet {layout} LOCATION '{tmp_path}/a b%'"
    )
    spark.sql(f"INSERT INTO {table} VALUES (-1, 0)")
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id", "1 AS part"
    )
    with pytest.raises(Exception, match="stop"):
        overwrite_table(failing_df.withColumn("new", lit(True)), table)
    assert collect_dicts(spark.table(table)) == [{"id": -1, "part": 0}]
    for _ in range(2):
        overwrite_table(
            spark.table(table).selectExpr("id + 1 AS id", "1 AS part", "true AS new"),
            table,
        )
    assert collect_dicts(spark.table(table)) == [{"id": 1, "part": 1, "new": True}]
    assert {path.name for path in tmp_path.iterdir()} <= {"a b%", "a b%.versions"}


@pytest.mark.parametrize("transactional", [False, True])
def test_table_keeps_initial_format_across_overwrites(
    spark, database, monkeypatch, transactional
):
    monkeypatch.setattr(
        "shelfmark.sources.tables.TRANSACTIONAL_FORMATS", ["orc"] * transactional
    )
    table = f"{database}.t"
    overwrite_table(spark.range(1), table, "orc")
    assert overwrite_table(spark.range(5, 7), table) == 2
    with pytest.raises(ValueError, match="not accepted"):
        overwrite_table(spark.range(9), table, accept=refuse)
    assert sorted(collect_tuples(spark.table(table))) == [(5,), (6,)]
    assert all(file.endswith(".orc") for file in spark.table(table).inputFiles())


def test_upsert_replaces_all_rows_for_key(spark, either_plan):
    target_df = spark.sql(
        "VALUES ('a', 0, 1), ('a', 0, 2), ('b', 0, 3), ('c', 5, 4) AS rows(key, age, value)"
    )
    updates_df = spark.sql(
        "VALUES ('a', 1, 5), ('a', 2, 6), ('a', 2, 7), ('c', 1, 8), ('d', 1, 9) AS rows(key, age, value)"
    )
    merged_df = upsert_rows(target_df, updates_df, "key", col("age"))
    assert sorted(value for _, _, value in collect_tuples(merged_df)) == [3, 6, 7, 8, 9]


def test_batch_writes_are_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    for i, batch_id in enumerate(("one", "one", "two", "one")):
        write_batch(spark.range(i, i + 1), str(tmp_path), batch_id)
    for df in (
        read_batches(spark, str(tmp_path)),
        spark.read.parquet(str(tmp_path)).select("id"),
    ):
        assert sorted(collect_tuples(df)) == [(0,), (2,)]


def test_failed_or_rejected_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    folder = str(tmp_path)
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        write_batch(failing_df, folder, "batch")
    with pytest.raises(ValueError, match="not accepted"):
        write_batch(spark.range(8), folder, "batch", accept=refuse)
    before_retry_df = read_batches(spark, folder, "id bigint")
    assert write_batch(spark.range(1), folder, "batch") == 1
    assert (
        collect_tuples(before_retry_df),
        collect_tuples(read_batches(spark, folder, "id bigint, new int")),
    ) == ([], [(0, None)])


def test_current_version_is_latest_committed_version(spark, tmp_path):
    folder = str(tmp_path / "a [b]")
    assert get_current_version(spark, folder) is None
    for number in range(11):
        Version(next_version_folder(spark, folder), {"number": number}).switch_to(spark)
    uncommitted_folder = next_version_folder(spark, folder)
    spark.range(1).write.parquet(uncommitted_folder)
    assert get_current_version(spark, folder).properties == {"number": 10}
    assert next_version_folder(spark, folder) > uncommitted_folder


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No rows"):
        read_batches(spark, str(tmp_path))


def test_marker_file_cannot_be_overwritten(spark, tmp_path):
    marker = Location(spark, str(tmp_path / "1.json"))
    marker.publish_text("first")
    with pytest.raises(FileExistsError):
        marker.publish_text("second")
    assert marker.read_text() == "first"
