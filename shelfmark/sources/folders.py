"""A marker-file commit protocol for plain Parquet directories.

Each write goes to a new directory and commits by creating a marker file. Partial writes are never visible,
readers keep a consistent snapshot, and existing data is never overwritten.

A rebuild creates a *version*, and only the latest is read. Streams and merges append *batches*, which are all read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import ValidationCallback, empty_dataframe

COMMIT_MARKER = "_complete.json"

# Partition column identifying the batch that wrote each row.
BATCH_COLUMN = "written_in"


class Version(NamedTuple):
    """The output directory and metadata of one rebuild."""

    folder: str
    properties: dict

    def switch_to(self, spark: SparkSession) -> None:
        """Commit this version. Call only after all of its data has been written."""
        Location(spark, f"{self.folder}/{COMMIT_MARKER}").publish_text(
            json.dumps(self.properties)
        )


def next_version_folder(spark: SparkSession, folder: str) -> str:
    """Return the next version's directory path, numbered after all existing versions, committed or not."""
    version_numbers = (
        int(path.rpartition("-")[2])
        for path in Location(spark, folder).matching("version-*")
    )
    return f"{folder}/version-{max(version_numbers, default=0) + 1:08d}"


def get_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, if any. A retention job may delete the others once no longer in use."""
    markers = Location(spark, folder).matching(f"version-*/{COMMIT_MARKER}")
    if not markers:
        return None
    return Version(
        max(markers).rpartition("/")[0],
        json.loads(Location(spark, max(markers)).read_text()),
    )


def write_batch(
    df: DataFrame,
    folder: str,
    batch_name: str,
    partition_by: Sequence[str] = (),
    accept: ValidationCallback | None = None,
) -> int | None:
    """Write a batch idempotently. Return the row count, or ``None`` if ``batch_name`` is already committed."""
    spark = df.sparkSession
    observation = Observation()
    batch_path = f"{folder}/{BATCH_COLUMN}={batch_name}"
    if Location(spark, batch_path).matching(f"*/{COMMIT_MARKER}"):
        return None
    attempt_path = f"{batch_path}/attempt={uuid.uuid4()}"
    df.observe(observation, count("*").alias("n_rows")).write.partitionBy(
        *partition_by
    ).parquet(attempt_path)
    if accept:
        accept()
    Location(spark, f"{attempt_path}/{COMMIT_MARKER}").publish_text(
        json.dumps(observation.get)
    )
    return observation.get["n_rows"]


def list_committed_batches(spark: SparkSession, folder: str) -> list[str]:
    """Return the directories of all committed batches."""
    return [
        marker.rpartition("/")[0]
        for marker in Location(spark, folder).matching(
            f"{BATCH_COLUMN}=*/*/{COMMIT_MARKER}"
        )
    ]


def read_batches(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read all committed batches.

    With a ``schema``, missing columns are null and the result is empty if there are no batches.
    """
    if schema is None:
        return read_batches_with_names(spark, folder).drop(BATCH_COLUMN)
    batches = list_committed_batches(spark, folder)
    if not batches:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", folder)
        .parquet(*batches)
        .select(StructType.fromDDL(schema).names)
    )


def read_batches_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed batches, with each row's batch name in ``BATCH_COLUMN``."""
    if not (batches := list_committed_batches(spark, folder)):
        raise FileNotFoundError(f"No rows have been saved in {folder}.")
    return spark.read.option("basePath", folder).parquet(*batches).drop("attempt")
