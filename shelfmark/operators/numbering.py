"""Global row numbers and running totals without a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfmark.session import checkpoint

# The low bits of a monotonically increasing id hold the row offset within its partition.
ROW_OFFSET_MASK = (1 << 33) - 1


def with_running_totals(
    df: DataFrame, row_number_col: str, **weights: Column
) -> DataFrame:
    """Add a zero-based ``row_number_col`` and an exclusive running total per named weight, in the current row order.

    A checkpoint fixes the order so that a retried task sees the same rows. Only one row
    of totals per partition is collected to the driver.
    """
    checkpointed = checkpoint(
        df.withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    sum_exprs = (F.sum(weight).alias(name) for name, weight in weights.items())
    totals = {
        row["_part"]: row
        for row in checkpointed.groupBy("_part")
        .agg(count("*").alias(row_number_col), *sum_exprs)
        .collect()
    }

    def get_partition_offset(name: str) -> Column:
        partition_totals = (
            totals[partition][name] if partition in totals else 0
            for partition in range(max(totals, default=0))
        )
        return expr(
            f"array({','.join(f'{offset}L' for offset in accumulate(partition_totals, initial=0))})[_part]"
        )

    window = Window.partitionBy("_part").orderBy("_place")
    new_columns = {
        name: get_partition_offset(name) + F.sum(weight).over(window) - weight
        for name, weight in weights.items()
    }
    new_columns[row_number_col] = get_partition_offset(row_number_col) + col(
        "_place"
    ).bitwiseAND(ROW_OFFSET_MASK)
    return checkpointed.withColumns(new_columns).drop("_part", "_place")
