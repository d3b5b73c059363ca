"""Helpers for path-based Parquet tables and catalog tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructField, StructType

from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.session import checkpoint, apply_tuning_defaults
from shelfmark.sources.filesystem import Location

# Non-transactional formats, where a native overwrite deletes the old data before writing the new data.
FILE_FORMATS = ("parquet", "orc")
TRANSACTIONAL_FORMATS = ("delta", "iceberg")

# Called after the output is materialized but before it is visible to readers. Raises to abort the write.
ValidationCallback = Callable[[], None]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, applying the tuning defaults for wide rows."""
    return (
        apply_tuning_defaults(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table for expensive per-row work, repartitioning by its key if most cores would otherwise be idle.

    Tables that already have enough files or row groups are not shuffled.
    """
    df = load(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = df.select().rdd.getNumPartitions()
    if (location := Location(spark, table_path(data_dir, name))).is_file():
        n_splits = min(n_splits, location.n_row_groups())
    return df if 2 * n_splits > n_cores else df.repartition(n_cores, df.columns[0])


def as_dataframe(
    spark: SparkSession, table: DataFrame | str, schema: str | None = None
) -> DataFrame:
    """Resolve a table name or DataFrame to a DataFrame, conforming it to ``schema`` if given."""
    df = spark.table(table) if isinstance(table, str) else table
    return df.to(StructType.fromDDL(schema)) if schema else df


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def overwrite_table(
    rows: DataFrame,
    name: str,
    table_format: str | None = None,
    accept: ValidationCallback | None = None,
) -> int:
    """Overwrite a catalog table and return the number of rows written.

    A missing table is created in ``table_format`` or the session's default format. An existing table keeps its format.

    Schema evolution is additive: new columns are added and columns missing from ``rows`` are filled with nulls.
    Type changes would break downstream readers, so they are rejected before anything is modified.

    If the write or validation fails, the existing data and schema are preserved. Non-transactional tables are
    written to a new sibling directory before the table location is updated. Old directories remain for active
    readers until a retention job deletes them. Partitioned and bucketed tables can't be relocated this way,
    so their rows are fully materialized before the overwrite.
    """
    spark = rows.sparkSession
    observation = Observation()
    rows, new_fields = _align_to_table_schema(rows, name, table_format)
    metadata = {
        row[0]: row[1]
        for row in spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}
        ).collect()
    }
    provider = metadata.get("Provider", "").lower()
    if provider in TRANSACTIONAL_FORMATS:
        return _insert(
            _materialize_and_validate(rows, accept) if accept else rows,
            name,
            new_fields,
            overwrite=True,
        )
    if provider not in FILE_FORMATS or metadata.keys() & {
        "# Partition Information",
        "Num Buckets",
    }:
        return _insert(
            _materialize_and_validate(rows, accept), name, new_fields, overwrite=True
        )

    base_path = re.sub(
        r"\.versions/[0-9a-f]{32}$", "", metadata["Location"].rstrip("/")
    )
    version_path = f"{base_path}.versions/{uuid.uuid4().hex}"
    rows.observe(observation, count("*").alias("rows")).write.save(
        version_path, provider
    )
    if accept:
        accept()
    _add_columns(spark, name, new_fields)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
        {"name": name, "folder": version_path},
    )
    return observation.get["rows"]


def append_to_table(
    rows: DataFrame, name: str, accept: ValidationCallback | None = None
) -> int:
    """Append to a catalog table and return the number of rows written.

    Uses the same schema evolution and validation rules as ``overwrite_table``.
    """
    rows, new_fields = _align_to_table_schema(rows, name, None)
    return _insert(
        _materialize_and_validate(rows, accept) if accept else rows,
        name,
        new_fields,
        overwrite=False,
    )


def _materialize_and_validate(
    rows: DataFrame, accept: ValidationCallback | None
) -> DataFrame:
    rows = checkpoint(rows)
    if accept:
        accept()
    return rows


def _insert(
    rows: DataFrame, name: str, new_fields: list[StructField], overwrite: bool
) -> int:
    spark = rows.sparkSession
    observation = Observation()
    _add_columns(spark, name, new_fields)
    aligned_df = rows.select(spark.table(name).columns)
    aligned_df.observe(observation, count("*").alias("rows")).write.insertInto(
        name, overwrite
    )
    return observation.get["rows"]


def _align_to_table_schema(
    rows: DataFrame, name: str, table_format: str | None
) -> tuple[DataFrame, list[StructField]]:
    """Return ``rows`` with the target table's columns first, and the fields to add to the table.

    A missing table is created before any data is written. Otherwise an interrupted write would
    leave an orphaned directory with no catalog entry, and Spark would reject the retry.
    """
    spark = rows.sparkSession
    source_fields = {field.name.lower(): field for field in rows.schema.toNullable()}
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, source=table_format, schema=StructType(list(source_fields.values()))
        )
        return rows, []

    columns = []
    for field in spark.table(name).schema:
        source_field = source_fields.pop(field.name.lower(), None)
        old_type, new_type = (
            f.dataType.simpleString() for f in (field, source_field or field)
        )
        if new_type != old_type:
            raise ValueError(
                f"Column {field.name} of {name} is {old_type} and can't become {new_type}."
            )
        columns.append(
            (
                rows[field.name] if source_field else lit(None).cast(field.dataType)
            ).alias(field.name)
        )
    new_fields = list(source_fields.values())
    return rows.select(*columns, *(field.name for field in new_fields)), new_fields


def _add_columns(spark: SparkSession, name: str, columns: list[StructField]) -> None:
    if columns:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({StructType(columns).toDDL()})",
            {"name": name},
        )
