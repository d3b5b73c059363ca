"""Run pipeline stages with checkpoints so an interrupted job can resume after its last completed stage."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import load_repartitioned, table_path

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageTable(NamedTuple):
    """A stage's Parquet output table."""

    stage: str
    folder: str
    n_rows: int


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> list[StageTable]:
    """Run the stages in order on the ``documents`` table in ``data_dir``, writing their outputs under ``work_dir``.

    Stages already completed in ``work_dir`` are skipped. Each attempt writes to a new directory and is committed
    only when a marker file points to it, so partial output is never read. Nothing is deleted.

    Raises ``ValueError`` if a completed stage ran on different input: documents with another path or size, or
    another upstream table. Changes to a stage's code are not detected, so use a new ``work_dir`` after making them.
    """
    source = Location(spark, table_path(data_dir, "documents"))
    input_id = f"{source.qualified()} ({source.size()} bytes)"
    docs = load_repartitioned(spark, data_dir, "documents")
    tables = []
    for name, stage in stages:
        marker = Location(spark, f"{work_dir}/{name}/finished.json")
        if not marker.exists():
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(
                f"{work_dir}/{attempt_dir}", compression="zstd"
            )
            marker.publish_text(json.dumps({"input": input_id, "table": attempt_dir}))
        metadata = json.loads(marker.read_text())
        if metadata["input"] != input_id:
            raise ValueError(
                f"Stage {name} in {work_dir} was run on {metadata['input']}, not on {input_id}."
            )
        input_id = metadata["table"]
        output_dir = f"{work_dir}/{metadata['table']}"
        docs = spark.read.parquet(output_dir)
        tables.append(StageTable(name, output_dir, docs.count()))
        log.info("Stage %s left %d rows", name, tables[-1].n_rows)
    return tables
