"""Summary reports on the contents of the document library."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    octet_length,
)

from shelfmark.functions.text import file_name, local_path
from shelfmark.session import checkpoint, prepare_join_lookup


def build_path_catalog(chunks: DataFrame) -> DataFrame:
    """Return one row per normalized document path, with the number of documents that share its file name.

    Counts are joined back rather than computed in a window to avoid skew: most files may be named ``index.pdf``.
    """
    paths = checkpoint(
        chunks.groupBy(local_path("path").alias("local_path"))
        .agg(count("*").alias("n_chunks"), countDistinct("path").alias("n_spellings"))
        .withColumn("file_name", file_name("local_path"))
    )
    name_counts = paths.groupBy("file_name").agg(count("*").alias("n_same_name"))
    catalog = paths.join(
        prepare_join_lookup(name_counts, octet_length("file_name")), "file_name"
    )
    return catalog.select(
        "local_path", "file_name", "n_chunks", "n_spellings", "n_same_name"
    )


def stage_totals(stages: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Return one row of totals per stage. ``stages`` maps each name to its DataFrame and payload size column."""
    totals = (
        df.agg(
            lit(stage).alias("stage"),
            count("*").alias("n_rows"),
            countDistinct("path").alias("n_paths"),
            count_if(coalesce(payload_size, lit(0)) == 0).alias("n_without_payload"),
        )
        for stage, (df, payload_size) in stages.items()
    )
    return reduce(DataFrame.unionByName, totals).withColumn(
        "is_empty", col("n_rows") == 0
    )
