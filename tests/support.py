"""Test helpers for reading and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow.parquet as pq

from shelfmark.schemas import ITEM_FIELDS, TABLE_SCHEMAS


def table(data_dir, name):
    """Read a Parquet table as a list of dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def deduplicate_by(rows, key):
    return list({row[key]: row for row in rows}.values())


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def make_table_df(spark, name, rows):
    """Create a DataFrame from dictionaries using the named table's schema; missing columns are null."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def item(**fields):
    return {name: fields.get(name) for name in ITEM_FIELDS}


def at(minutes):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def call(arguments, name="search_documents", call_id="c1"):
    return item(type="function_call", name=name, call_id=call_id, arguments=arguments)


def make_change(change_id, path, minute, text=None, deleted=False):
    metadata = {"change_id": change_id, "path": path, "modification_time": at(minute)}
    return {**metadata, "deleted": deleted, "clean_markdown_text": text}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def close(left, right, tolerance=1e-7):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right)
            and all(close(*pair, tolerance) for pair in zip(left, right))
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples are equal, ignoring row order and float rounding error."""

    def sort_key(row):
        return [
            str(value.timestamp() if isinstance(value, datetime) else value)
            for value in row
            if _is_exact(value)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if not close(actual_row, expected_row):
            assert actual_row == expected_row


def _is_exact(value):
    return not isinstance(value, float | list | dict)


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))
