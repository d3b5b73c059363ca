"""Index health metrics: list balance, query traffic and recall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from shelfmark.operators.index import VectorIndex
from shelfmark.operators.retrieval import ANSWER_K, index_search


def compute_list_stats(index: VectorIndex, searches: DataFrame) -> DataFrame:
    """Compute vector, document and search counts and centroid similarity per list, including empty lists."""
    entry_stats = index.entries.groupBy("list_id").agg(
        count("*").alias("n_vectors"),
        countDistinct("path").alias("n_paths"),
        avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
    )
    routed = index.assign(searches.select("search_id", "embedding"), "search_id")
    search_counts = routed.groupBy("list_id").agg(
        countDistinct("search_id").alias("n_searches")
    )
    list_stats = (
        index.centres.select("list_id")
        .join(entry_stats, "list_id", "left")
        .join(search_counts, "list_id", "left")
    )
    return list_stats.fillna(0, ["n_vectors", "n_paths", "n_searches"])


def summarize_index(
    index: VectorIndex, n_input_chunks: int, vectors_per_list: int = 10
) -> DataFrame:
    """Return a one-row summary of index size and balance; ``n_input_chunks`` includes skipped chunks.

    ``imbalance`` is the cost of a typical search relative to an index with evenly sized lists.
    """
    list_size = col("count")
    n_vectors = col("n_vectors")
    totals = (
        index.entries.groupBy("list_id")
        .count()
        .agg(
            coalesce(F.sum(list_size), lit(0)).alias("n_vectors"),
            count_if(list_size >= ANSWER_K).alias("n_long_lists"),
            coalesce(F.max(list_size), lit(0)).alias("largest_list"),
            F.sum(list_size**2).alias("squares"),
        )
    )
    return totals.select(
        n_vectors,
        (n_input_chunks - n_vectors).alias("n_skipped"),
        lit(index.n_lists).cast("bigint").alias("n_lists"),
        (index.n_lists - col("n_long_lists")).alias("n_short_lists"),
        "largest_list",
        try_divide(index.n_lists * col("squares"), n_vectors**2).alias("imbalance"),
        greatest(floor(n_vectors / vectors_per_list), lit(1)).alias("advised_lists"),
    )


def compute_recall_by_probes(
    index: VectorIndex,
    questions: DataFrame,
    probe_counts: Sequence[int],
    k: int = ANSWER_K,
) -> DataFrame:
    """Compute recall at ``k`` and the number of vectors compared for each probe count.

    Lists are ranked once per question. Each probe count selects a prefix of that ranking, so hits and
    list sizes are aggregated by list rank (``place``) and no search is repeated.
    """
    routed = index.route(questions, "question_id", max(probe_counts))
    list_ranks = routed.select(
        "question_id", posexplode("nearest.id").alias("place", "list_id")
    )
    exact_hits = index_search(questions, index, k=k, n_probes=None).join(
        list_ranks, ["question_id", "list_id"], "left"
    )
    list_sizes = list_ranks.join(
        index.entries.groupBy("list_id").agg(count("*").alias("size")), "list_id"
    )
    counts = (
        exact_hits.selectExpr("place", "1L AS n_hits", "0L AS size")
        .unionByName(list_sizes.selectExpr("place", "0L AS n_hits", "size"))
        .unionByName(
            questions.sparkSession.sql("SELECT 0 AS place, 0L AS n_hits, 0L AS size")
        )
    )
    totals_by_rank = counts.groupBy("place").agg(
        F.sum("n_hits").alias("n_hits"), F.sum("size").alias("size")
    )

    def sum_over_probed_lists(column: str) -> Column:
        return F.sum(when(col("place") < col("n_probes"), col(column)))

    probe_grid = totals_by_rank.withColumn("n_probes", explode(lit(list(probe_counts))))
    return probe_grid.groupBy("n_probes").agg(
        F.sum("n_hits").alias("n_exact"),
        sum_over_probed_lists("n_hits").alias("n_found"),
        try_divide(sum_over_probed_lists("n_hits"), F.sum("n_hits")).alias("recall"),
        sum_over_probed_lists("size").alias("n_compared"),
    )
