"""Spark session setup, configurable size limits and shared scratch storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

TUNING_CONFIG = {
    # A row can hold a whole document or a thousand floats, so the default batch sizes are too large for a task.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value for duplicate JSON keys. Otherwise the input is rejected as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Without watermarks, streaming state is unbounded. Keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Estimated size of a broadcast row with a few numeric columns.
NARROW_ROW_BYTES = 48

# Target range of rows per task at about 1 ms per row, and the maximum number of tasks per stage.
MIN_EXPENSIVE_ROWS = 256
MAX_EXPENSIVE_ROWS = 32_768
MAX_TASKS = 100_000


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's default config and any ``overrides``."""
    builder = SparkSession.builder.appName("shelfmark").config(
        map={**STARTUP_CONFIG, **(overrides or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply each ``TUNING_CONFIG`` value that is not already set on the session."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@dataclass(frozen=True)
class SizeLimits:
    """Broadcast and per-task size limits. Jobs that exceed them fall back to a shuffle without dropping rows."""

    broadcast_vectors: int
    broadcast_bytes: int
    task_vectors: int
    task_calls: int

    @classmethod
    def of(cls, spark: SparkSession) -> SizeLimits:
        return cls(
            broadcast_vectors=int(
                spark.conf.get("spark.shelfmark.maxBroadcastVectors", "16384")
            ),
            broadcast_bytes=int(
                spark.conf.get("spark.shelfmark.maxBroadcastBytes", str(64 << 20))
            ),
            task_vectors=int(spark.conf.get("spark.shelfmark.maxTaskVectors", "8192")),
            task_calls=int(spark.conf.get("spark.shelfmark.maxTaskCalls", "500")),
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting: on a cluster a temporary folder
    would be invisible to other executors and be lost with its machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        if checkpoint_dir is None:
            checkpoint_dir = tempfile.mkdtemp(prefix="shelfmark-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in shared scratch storage and return its name."""
    name = f"shelfmark_{uuid.uuid4().hex}"
    location = new_scratch_folder(spark, "tables").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the named aggregates in the same pass.

    The metrics are observed in the job's final stage, where Spark does not double-count retried tasks.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for expensive per-row work, sizing partitions from the estimated ``n_rows``.

    AQE sizes partitions by bytes alone and would coalesce a million short questions into one task.
    """
    min_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(n_rows / MIN_EXPENSIVE_ROWS),
    )
    return rows.repartition(
        max(1, min_partitions, min(MAX_TASKS, ceil(n_rows / MAX_EXPENSIVE_ROWS))), *keys
    )


def broadcast_within_limit(rows: DataFrame, n_bytes: int | None) -> DataFrame:
    """Hint a broadcast join if ``n_bytes`` is within the limit. ``None`` (a sum over no rows) counts as zero.

    Otherwise force a sort-merge join, since Spark may severely underestimate the size.
    """
    can_broadcast = (n_bytes or 0) <= SizeLimits.of(rows.sparkSession).broadcast_bytes
    return rows.hint("broadcast" if can_broadcast else "merge")


def prepare_join_lookup(rows: DataFrame, text_bytes: Column | int = 0) -> DataFrame:
    """Prepare a lookup table with unique join keys for a join with a potentially skewed table.

    The lookup is checkpointed, then broadcast if its size is within the limit. ``text_bytes`` is the
    per-row payload size beyond a few numeric columns. For larger lookups, the checkpoint ensures that
    the join reads directly from a shuffle so AQE can split skewed partitions, which it can't do when
    an aggregation feeds the join directly.
    """
    lookup_df, metrics = checkpoint_with_metrics(
        rows, bytes=F.sum(lit(text_bytes) + NARROW_ROW_BYTES)
    )
    return broadcast_within_limit(lookup_df, metrics["bytes"])
