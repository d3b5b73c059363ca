"""Tests that routing keeps candidate lists in memory for only one block of a batch at a time."""

from pyspark.sql.functions import col, expr

from shelfmark.functions.ranking import MATMUL_BATCH_SIZE
from shelfmark.operators import routing
from tests.support import collect_tuples


def test_batch_is_routed_in_bounded_blocks(spark, monkeypatch):
    original = routing._descend_block

    def descend_with_size_check(levels, vectors, lists, n_vectors):
        if len(vectors) > MATMUL_BATCH_SIZE:
            raise MemoryError("too many vectors descend at once")
        return original(levels, vectors, lists, n_vectors)

    monkeypatch.setattr(routing, "_descend_block", descend_with_size_check)
    circle_vector = expr("array(float(cos(id % 6)), float(sin(id % 6)))")
    tree = routing.CentroidTree.flat(
        spark.range(6).select(
            col("id").alias("list_id"), circle_vector.alias("centre")
        ),
        6,
    )
    assigned = tree.assign(
        spark.range(0, 1500, 1, 1).withColumn("embedding", circle_vector), "id"
    )
    assert sorted(collect_tuples(assigned.select("id", "list_id"))) == [
        (n, n % 6) for n in range(1500)
    ]
