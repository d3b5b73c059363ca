"""Prefix filtering for exact set similarity joins (Chaudhuri et al., 2006; Xiao et al., 2008).

With shingles ordered rarest first, if two sets share ``n`` shingles, the first shared one is followed by at least
``n - 1`` others in both. Similar sets overlap so much that it must fall within a short prefix of each.
Templated texts differ in exactly these rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, count, desc, explode, row_number, size

from shelfmark.llm.arrays import slice_batches_by_bytes
from shelfmark.llm.corpus import save, aggregate_for_skew_join
from shelfmark.llm.minhash import MinHash

SLICE_BYTES = 2 << 20


def rare_shingle_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket texts by their rarest shingles and return ``bucket``, ``node`` and ``leads``.

    Any two similar texts share a bucket in which ``leads`` is true for at least one of them.
    ``texts`` must have one ``text`` per ``node`` and ``variant``.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            shingle_sets = [
                hashes.view(np.int64)
                for hashes in minhash.shingle_hashes(batch["text"])
            ]
            yield batch.select(["node", "variant"]).append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    shingle_sets = save(
        texts.mapInArrow(
            hash_shingles, "node long, variant long, shingles array<long>"
        ),
        "shingles",
    )
    set_size = size("shingles").cast("long").alias("size")
    postings = (
        shingle_sets.select("node", "variant", set_size, "shingles")
        .withColumn("bucket", explode("shingles"))
        .drop("shingles")
    )
    shared_postings = postings.join(
        aggregate_for_skew_join(postings, ["bucket"], n_holders=count("*")).filter(
            "n_holders > 1"
        ),
        "bucket",
    )
    frequency_window = Window.partitionBy("node", "variant").orderBy(
        desc("n_holders"), "bucket"
    )
    ranked = shared_postings.withColumn(
        "rank", row_number().over(frequency_window).cast("long")
    )

    # At Jaccard threshold t, the overlap covers at least t of the larger set and 2t / (1 + t) of the smaller one.
    (numerator, denominator), rank = minhash.fraction.as_integer_ratio(), col("rank")
    in_probe_prefix = rank * denominator >= numerator * col("size")
    in_index_prefix = rank * (numerator + denominator) >= 2 * numerator * col("size")
    return (
        ranked.filter(in_probe_prefix)
        .groupBy("bucket", "node")
        .agg(bool_or(in_index_prefix).alias("leads"))
    )
