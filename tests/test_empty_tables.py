"""Test that every query handles empty input tables."""

import pytest

from shelfmark import queries
from shelfmark.schemas import TABLE_SCHEMAS

# Expected row counts for reports that return rows even when their input is empty.
FIXED_ROW_COUNTS = {
    "calibrate_threshold": 101,
    "chunk_counts": 1,
    "compare_chunk_settings": 2,
    "index_recall_by_probes": 4,
    "index_summary": 1,
    "render_sample_document": 1,
    "stage_totals": 4,
    "threshold_sweep": 28,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).limit(0).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize("name", queries.discover_queries())
def test_query_returns_expected_row_count_for_empty_tables(spark, empty_dir, name):
    assert len(
        queries.discover_queries()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
