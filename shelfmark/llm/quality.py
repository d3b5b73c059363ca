"""Quality filter that keeps documents that are mostly content, using a conditional random field to label lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shelfmark.functions.matrices import to_vectors
from shelfmark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    slice_batches_by_bytes,
)
from shelfmark.llm.corpus import doc_id, select_id_and_text
from shelfmark.llm.crf import LinearChainCRF
from shelfmark.llm.line_features import LineBatch

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Prior feature weights for the content label. Training initializes from them and regularizes towards them.
PRIOR_WEIGHTS = {
    "bias": 1.0,
    "log_words": 3.0,
    "text_share": 0.5,
    "upper_share": -5.0,
    "digit_share": -4.0,
    "symbol_words": -8.0,
    "shouted_words": -5.0,
    "letterless_words": -4.0,
    "echoed_words": -10.0,
    "long_words": -3.0,
    "starts_upper": 0.3,
    "ends_sentence": 0.7,
    "is_repeat": -2.0,
    "is_short": -0.2,
    "is_header": -0.5,
    "is_footer": -0.5,
}
PRIOR_MODEL = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# In a good document, a short line found in at least this many sampled texts is labelled boilerplate.
MIN_TEMPLATE_TEXTS = 5

# Good documents are mostly content, so if template lines exceed this share of one, they stay labelled as content.
MAX_TEMPLATE_SHARE = 0.25

METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>"
)


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_lines: int = 48
) -> LinearChainCRF:
    """Fit the line model on a bounded sample of the documents in ``labels`` (``doc_id``, ``quality``).

    Document labels act as weak line labels: a bad document (quality 0) is all boilerplate, and a good one is content
    except for its template lines. Up to ``max_docs`` documents are sampled by hash, with at most ``max_lines``
    consecutive lines each; only their features are collected to the driver. Null labels are ignored, and the
    lowest is used if a document has several. With no labels, the result is ``PRIOR_MODEL``.
    """
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy(doc_id())
        .agg((F.min("quality") > 0).alias("good"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_docs)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, LineBatch.SLICE_BYTES):
            lines = LineBatch(batch["text"])
            n_lines = np.diff(lines.offsets)
            chain_ids = batch["chain"].to_numpy()
            n_sampled = np.minimum(n_lines, max_lines)
            line_indices = concat_ranges(
                lines.offsets[:-1] + chain_ids % (n_lines - n_sampled + 1), n_sampled
            )
            rows = offsets_to_segment_ids(lines.offsets)[line_indices]
            features = _build_feature_matrix(lines)[line_indices]
            yield pa.record_batch(
                {
                    "chain": chain_ids[rows],
                    "number": lines.numbers[line_indices],
                    "good": batch["good"].take(rows),
                    "short": lines.is_short[line_indices],
                    "hash": pa.array(
                        map(xxhash.xxh32_intdigest, lines.as_bytes(line_indices)),
                        pa.int64(),
                    ),
                    "features": to_vectors(features),
                }
            )

    sample = (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("chain", xxhash64("text"))
        .mapInArrow(
            extract_features,
            "chain long, number long, good boolean, short boolean, hash long, features array<double>",
        )
        .groupBy("chain", "number", "short", "hash", "features")
        .agg(F.min("good").alias("good"))
        .orderBy("chain", "number")
        .limit(max_docs * max_lines)
        .toArrow()
    )
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    )
    offsets = lengths_to_offsets(
        np.unique(sample["chain"].to_numpy(), return_counts=True)[1]
    )
    text_shares = features[:, list(PRIOR_WEIGHTS).index("text_share")]
    return PRIOR_MODEL.refit(
        features,
        offsets,
        _derive_content_labels(sample, text_shares, offsets_to_segment_ids(offsets)),
    )


def evaluate_quality(
    docs: DataFrame, model: LinearChainCRF = PRIOR_MODEL, min_content_share: float = 0.5
) -> DataFrame:
    """Compute quality metrics, line labels and a keep flag for each document, without a shuffle.

    Words are delimited by ASCII whitespace, and lines by line feeds. Each output row has ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in an 8-gram that occurs at least twice, including its first occurrence;
    - ``base_failed``: the document has fewer than 20 words, or over 30% of them are in repeated 8-grams;
    - ``kept``: ``base_failed`` is false and ``content_share`` is at least ``min_content_share``;
    - ``content_share``: the fraction of ``word_chars`` in lines that Viterbi decoding labels as content;
    - ``boilerplate_lines``: zero-based line numbers of the remaining non-blank lines.

    A null, empty or blank text gets 0 for every metric and fails. Rows are evaluated independently, so null ids
    and duplicate rows are preserved, and empty input gives an empty result. Long texts are decoded without
    truncation, decoding ties resolve to content, and other columns are ignored.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, LineBatch.SLICE_BYTES):
            lines = LineBatch(batch["text"])
            is_content = model.decode(_build_feature_matrix(lines), lines.offsets)
            word_chars = segment_sums(lines.n_chars, lines.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": segment_sums(lines.n_words, lines.offsets),
                    "word_chars": word_chars,
                    "n_symbols": segment_sums(lines.n_symbols, lines.offsets),
                    "n_dup_lines": segment_sums(lines.is_repeat, lines.offsets),
                    "n_repeat_words": lines.repeated_words(),
                    "content_share": segment_sums(
                        lines.n_chars * is_content, lines.offsets
                    )
                    / np.maximum(word_chars, 1),
                    "boilerplate_lines": pa.ListArray.from_arrays(
                        lengths_to_offsets(~is_content)[lines.offsets],
                        lines.numbers[~is_content].astype(np.int32),
                    ),
                }
            )

    metrics = select_id_and_text(docs).mapInArrow(compute_metrics, METRICS_SCHEMA)
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    is_kept = ~base_failed & (col("content_share") >= min_content_share)
    *base_cols, share_col, boilerplate_col = metrics.columns
    return metrics.select(
        *base_cols,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        share_col,
        boilerplate_col,
    )


def _derive_content_labels(
    sample: pa.Table, text_shares: np.ndarray, chain_ids: np.ndarray
) -> np.ndarray:
    """Return 1 for non-template lines of good documents and 0 for all other lines."""
    is_good, is_short, hashes = (
        sample[name].to_numpy() for name in ("good", "short", "hash")
    )
    distinct_hashes, n_texts = np.unique(
        np.unique(np.column_stack([hashes, chain_ids]), axis=0)[:, 0],
        return_counts=True,
    )
    is_template = is_short & np.isin(
        hashes, distinct_hashes[n_texts >= MIN_TEMPLATE_TEXTS]
    )
    is_template &= (
        np.bincount(chain_ids, text_shares * is_template) <= MAX_TEMPLATE_SHARE
    )[chain_ids]
    return (is_good & ~is_template).astype(np.int64)


def _build_feature_matrix(lines: LineBatch) -> np.ndarray:
    features = lines.features()
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS])
