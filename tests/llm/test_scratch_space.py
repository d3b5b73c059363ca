"""Test that a step's shuffle files are cleaned up as soon as its result is saved."""

import time
from pathlib import Path

import pytest

from shelfmark.llm.corpus import SHUFFLE_CLEANUP_CONF, clearing_shuffles, save
from shelfmark.session import checkpoint
from tests.support import collect_tuples


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def count_by_remainder(spark):
    return (
        spark.range(0, 900, 1, 2)
        .selectExpr("id % 3 AS remainder")
        .groupBy("remainder")
        .count()
    )


@pytest.mark.parametrize(
    "keep", [lambda df: save(df, "counts"), checkpoint], ids=["table", "checkpoint"]
)
def test_shuffle_cleanup_preserves_saved_result_and_unrelated_shuffles(spark, keep):
    existing_files = list_shuffle_files(spark)
    unrelated_df = count_by_remainder(spark)
    unrelated_df.collect()
    unrelated_files = list_shuffle_files(spark) - existing_files
    with clearing_shuffles(spark):
        saved_df = keep(count_by_remainder(spark))

    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files(spark) - existing_files != unrelated_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    assert (
        unrelated_files
        and list_shuffle_files(spark) - existing_files == unrelated_files
    )
    assert sorted(collect_tuples(saved_df)) == [(0, 300), (1, 300), (2, 300)]


@pytest.mark.parametrize("before", ["true", "false"])
def test_cleanup_config_is_restored_after_failure(spark, settings, before):
    settings({SHUFFLE_CLEANUP_CONF: before})
    with pytest.raises(ValueError, match="stop"), clearing_shuffles(spark):
        raise ValueError("stop")
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == before
