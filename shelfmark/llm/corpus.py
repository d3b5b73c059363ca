"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shelfmark.session import new_scratch_folder
from shelfmark.sources.filesystem import Location

# Composite key of id and text hash, which distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["doc", "variant"]
MAX_DOC_ID = 2**63 - 1

# The ASCII whitespace characters.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_id(), text_or_empty())


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def variant() -> Column:
    """Hash the text to distinguish rows that share an id. A 32-bit hash would likely collide at just 100,000 texts."""
    return xxhash64(text_or_empty()).alias("variant")


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns. They are never null, and rows with a null id sort last."""
    return [coalesce(doc_id(), lit(MAX_DOC_ID)).alias("doc"), variant()]


def row_as_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def save(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch space and read them back.

    The data survives executor loss, but lasts only as long as the application. Unlike a checkpoint, it is
    compressed and supports column pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, purpose)
    Location(spark, folder).create_temporary()
    rows.write.parquet(folder, "append", compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def clearing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for a sequence of steps that ``save`` their results.

    Otherwise the files remain until the driver runs garbage collection, and the steps may need disk space for all
    their shuffles at once. The setting applies to the whole session and is restored on exit.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def sort_by_file_order(rows: DataFrame) -> DataFrame:
    """Sort by file path and row index, since Spark reads the largest files first. No-op for non-file sources."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return rows
    return rows.orderBy(metadata["file_path"], metadata["row_index"])


def aggregate_for_skew_join(
    rows: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates per key, for joining back to rows whose keys may be skewed.

    Adaptive query execution (AQE) can split a skewed partition only if both sides of the join come directly from
    a shuffle. Grouping by a struct prevents Spark from reusing the aggregation's partitioning for the join.
    """
    grouped = rows.groupBy(struct(*keys).alias("key")).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select("key.*", *aggregates)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_sort(rows: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition and sort by ``key``, so that a task can stream through many contiguous groups of bounded size.

    The partition count is fixed, since AQE would size partitions by bytes rather than by compute cost.
    """
    return rows.repartition(get_shuffle_partitions(rows), key).sortWithinPartitions(
        key, *sort_cols
    )
