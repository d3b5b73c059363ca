"""Count tokens without materializing token ids by joining per-pre-token piece counts to per-document frequencies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
)

from shelfmark.llm.arrays import (
    TokenizedTexts,
    offsets_to_segment_ids,
    segment_sums,
    slice_batches_by_bytes,
)
from shelfmark.llm.corpus import select_id_and_text, save, variant
from shelfmark.llm.pretokens import PreTokenizer, load_tokenizer

SLICE_BYTES = 4 << 20
MAX_COMMON_PRETOKEN_BYTES = 64
FREQUENCIES_SCHEMA = "doc_id long, variant long, pretoken string, frequency long, n_bytes long, common_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = 300_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Counts use the ``tokenizers`` file at ``tokenizer_path`` and exclude BOS and EOS tokens. A special
    token that appears literally in a text counts as one token.

    Each distinct pre-token in the corpus is tokenized once, and the counts are joined back in two parts.
    Up to ``max_common`` of the most frequent pre-tokens are broadcast and summed map-side to avoid
    shuffling hot keys. The rest go through a shuffle join. The split does not affect the result.

    Null or empty texts have 0 bytes and 0 tokens. Rows with null or duplicate ids are counted separately,
    and empty input gives an empty result. Texts are never truncated, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(load_tokenizer(tokenizer_path))
    vocabulary = save(_count_pretoken_pieces(texts, tokenizer), "pretokens")
    common_counts = sc.broadcast(_get_most_frequent(vocabulary, max_common))

    def count_per_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pretokenizer = PreTokenizer(tokenizer.value)
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            yield from _join_common_pretokens(
                batch, pretokenizer.split(batch["text"]), common_counts.value
            )

    counts_df = texts.select("*", variant()).mapInArrow(
        count_per_document, FREQUENCIES_SCHEMA
    )
    # Document summary rows have no pre-token or frequency. Any evenly distributed join key avoids skew on null.
    counts_df = counts_df.withColumn(
        "pretoken", coalesce("pretoken", F.hash("doc_id", "variant").cast("string"))
    )
    token_count = coalesce("common_tokens", col("frequency") * col("n_pieces"))
    totals_df = (
        counts_df.join(vocabulary.select("pretoken", "n_pieces"), "pretoken", "left")
        .groupBy("doc_id", "variant")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(token_count).alias("tokens"),
            count("n_bytes").alias("n_rows"),
        )
    )
    exploded_df = totals_df.withColumn("row_no", explode(sequence(lit(1), "n_rows")))
    return exploded_df.select(
        "doc_id", "n_bytes", expr("tokens div n_rows").alias("n_tokens")
    )


def _count_pretoken_pieces(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus ``frequency`` and ``n_pieces``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pretokenizer = PreTokenizer(tokenizer.value)
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            pretokens = pretokenizer.split(batch["text"])
            counts = np.bincount(pretokens.ids, minlength=len(pretokens.vocabulary))
            yield pa.record_batch(
                {"pretoken": pretokens.vocabulary, "frequency": counts}
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = PreTokenizer(tokenizer.value)
        for batch in batches:
            piece_counts = map(
                pretokenizer.n_pieces, batch["pretoken"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("n_pieces", pa.array(piece_counts, pa.int32()))

    return (
        texts.select("text")
        .mapInArrow(count_occurrences, "pretoken string, frequency long")
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(add_piece_counts, "pretoken string, frequency long, n_pieces int")
    )


def _get_most_frequent(vocabulary: DataFrame, limit: int) -> pd.Series:
    """Return piece counts for the most frequent short pre-tokens, taking whole frequency buckets up to ``limit`` rows."""
    short_df = vocabulary.where(octet_length("pretoken") <= MAX_COMMON_PRETOKEN_BYTES)
    bucketed_df = short_df.withColumn("rank", floor(4 * log2(col("frequency") + 1)))
    buckets = sorted(bucketed_df.groupBy("rank").count().collect(), reverse=True)
    n_selected = np.searchsorted(
        np.cumsum([size for _, size in buckets]), limit, side="right"
    )
    selected_df = bucketed_df.where(
        col("rank").isin([rank for rank, _ in buckets[:n_selected]])
    )
    return (
        selected_df.select("pretoken", "n_pieces")
        .toArrow()
        .to_pandas()
        .set_index("pretoken")["n_pieces"]
    )


def _join_common_pretokens(
    batch: pa.RecordBatch, pretokens: TokenizedTexts, common_counts: pd.Series
) -> Iterator[pa.RecordBatch]:
    """Yield a summary row per document with its common-token total, plus a row per document and rare pre-token."""
    piece_counts = common_counts.reindex(
        pretokens.vocabulary.to_numpy(zero_copy_only=False), fill_value=-1
    ).to_numpy()
    piece_counts = piece_counts[pretokens.ids]
    n_distinct = len(pretokens.vocabulary)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "variant": batch["variant"],
            "pretoken": pa.nulls(len(batch), pa.string()),
            "frequency": pa.nulls(len(batch), pa.int64()),
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "common_tokens": segment_sums(
                np.maximum(piece_counts, 0), pretokens.offsets
            ),
        }
    )
    is_rare = piece_counts < 0
    pair_keys, frequency = np.unique(
        offsets_to_segment_ids(pretokens.offsets)[is_rare] * n_distinct
        + pretokens.ids[is_rare],
        return_counts=True,
    )
    row_indices, pretoken_ids = np.divmod(pair_keys, n_distinct)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "variant": batch["variant"].take(row_indices),
            "pretoken": pretokens.vocabulary.take(pretoken_ids),
            "frequency": frequency,
            "n_bytes": pa.nulls(len(row_indices), pa.int64()),
            "common_tokens": pa.nulls(len(row_indices), pa.int64()),
        }
    )
