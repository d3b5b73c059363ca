"""Rank all documents for each query item with integer BM25, scoring identical bags of words only once.

A document's score depends only on its bag of words (term frequencies restricted to the query vocabulary) and its
length normalization factor ``m``. Documents that match on both form an equivalence class and get the same score
for any query. Exact duplicates share a class, as do near duplicates that differ only in non-query terms.

Queries are split into blocks of bounded size, and each block takes one scan of the corpus:

1. Restrict each document to the block's vocabulary, and compute corpus statistics from the saved bags.
2. Group the bags into classes by hash, compare the bags to rule out collisions, and keep each class's lowest ids.
3. Score the classes within each partition. A task emits only its top ``k`` classes per query.
4. Explode those classes into their members, and rank by descending score and ascending id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    octet_length,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from shelfmark.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
    slice_batches_by_bytes,
)
from shelfmark.llm.corpus import MAX_DOC_ID, select_id_and_text, save, text_or_empty
from shelfmark.operators.numbering import with_running_totals
from shelfmark.session import NARROW_ROW_BYTES
from shelfmark.sources.tables import empty_dataframe

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The same tokenization as a byte lookup table: lowercase A-Z and map every delimiter to a space.
TERM_BYTE_TABLE = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20
        for byte in bytes(range(256)).lower()
    ),
    np.uint8,
)

SLICE_BYTES = 2 << 20

# Maximum number of scores or per-term partial scores that a task computes at once.
SCORES_PER_SLICE = 1 << 19

BAG_OF_WORDS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
TOP_CLASSES_SCHEMA = "item long, score long, members array<long>"
HITS_SCHEMA = "item long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """Integer BM25 parameters: ``k1`` in tenths and ``b`` in percent."""

    k1: int = 8
    b: int = 75

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100.")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents scoring above 0.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``N`` is the number of
    documents with at least one term, ``L`` their total term count, ``n`` one document's term count, ``df`` the
    document frequency and ``tf`` the term frequency. With ``div`` as floor division::

        w = floor(1000 ln((2 N + 2) / (2 df + 1)))
        m = 100 - b + (b n N div L)
        score = the sum of w (10**9 tf div (1000 tf + k1 m)) over the query's terms, including repeats

    Ties are broken by ascending id. ``queries`` has ``item_id`` and ``text`` columns. ``block_bytes`` limits how
    much query text is indexed and broadcast at once (a block may exceed it by one query) and doesn't affect results.

    A null or empty text has no terms and never matches. Every row is a separate query or document, even with a
    null or duplicate id; null ids rank last among ties. If either input is empty, so is the result. Very long
    texts are read in full. Other columns are ignored.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("k and block_bytes must be at least 1.")
    row_bytes = octet_length("text").cast("long") + NARROW_ROW_BYTES
    numbered_queries = with_running_totals(
        queries.select("item_id", text_or_empty()), "item", before=row_bytes
    )
    numbered_queries = save(
        numbered_queries.withColumn("block", expr(f"before div {block_bytes}")),
        "search-items",
    )
    blocks = sorted(
        block for (block,) in numbered_queries.select("block").distinct().collect()
    )
    block_hits = (
        _search_block(
            select_id_and_text(docs),
            numbered_queries.filter(col("block") == block),
            k,
            bm25,
        )
        for block in blocks
    )
    hits = reduce(
        DataFrame.union, block_hits, empty_dataframe(docs.sparkSession, HITS_SCHEMA)
    )
    return hits.join(numbered_queries.select("item", "item_id"), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def _search_block(
    docs: DataFrame, queries: DataFrame, k: int, bm25: Bm25Params
) -> DataFrame:
    """Return the top ``k`` hits for each query in one block."""
    sc = docs.sparkSession.sparkContext
    vocabulary, postings = _build_inverted_index(queries)
    bags = save(
        docs.mapInArrow(
            partial(_build_bags_of_words, sc.broadcast(vocabulary)), BAG_OF_WORDS_SCHEMA
        ),
        "bags",
    )
    n_docs, n_terms = bags.agg(count_if(col("n_terms") > 0), F.sum("n_terms")).first()
    doc_freqs = bags.select(explode("terms").alias("term")).groupBy("term").count()
    idf = floor(1000 * ln((2 * n_docs + 2) / (2 * col("count") + 1)))
    idf_table = doc_freqs.select("term", idf.alias("weight")).toArrow()
    idf_weights = np.zeros(len(vocabulary), np.int64)
    idf_weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()

    # Use decimal arithmetic because document length times corpus size can overflow 64 bits.
    length_norm = expr(
        f"{100 - bm25.b} + cast(n_terms AS decimal(12)) * {bm25.b} * {n_docs}L div {n_terms or 1}L"
    )
    classes = group_identical_bags(
        bags.filter(size("terms") > 0).withColumn("m", length_norm), k
    )
    top_classes = classes.mapInArrow(
        partial(_score_partition, sc.broadcast((postings, idf_weights)), bm25.k1, k),
        TOP_CLASSES_SCHEMA,
    )
    members = top_classes.select("item", "score", explode("members").alias("doc_id"))
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    return members.select("item", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def group_identical_bags(bags: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct ``terms``, ``counts`` and ``m``, with its lowest ``k`` ids as ``members``.

    Higher ids can never reach a query's top ``k``. Each task drops them before the shuffle, so even a class
    covering a third of the corpus shuffles only ``k`` rows per task. Rows are sorted by hash and the full bags
    are compared on ties, so a hash collision never merges different bags.
    """
    group_keys = ("bag_hash", "m", "terms", "counts")
    member_rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(asc_nulls_last("doc_id"))
    )
    top_members = (
        bags.withColumn("bag_hash", _bag_hash())
        .withColumn("place", member_rank)
        .filter(col("place") <= k)
    )
    members = sort_array(collect_list(struct("place", "doc_id")))["doc_id"]
    return (
        top_members.groupBy(*group_keys).agg(members.alias("members")).drop("bag_hash")
    )


def _bag_hash() -> Column:
    return xxhash64("m", "terms", "counts")


class _Postings(NamedTuple):
    """Term-to-query posting lists in CSR layout.

    For ``offsets[t] <= i < offsets[t + 1]``, term ``t`` occurs ``repeats[i]`` times in query ``items[places[i]]``.
    """

    items: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    repeats: np.ndarray


def _build_inverted_index(queries: DataFrame) -> tuple[pa.Array, _Postings]:
    """Return a block's vocabulary and the postings that map each term to the queries containing it."""
    terms = regexp_extract_all(
        translate("text", ASCII_UPPERCASE, ASCII_UPPERCASE.lower()),
        lit(TERM_PATTERN),
        0,
    )
    term_counts = (
        queries.select("item", explode(terms).alias("term"))
        .groupBy("term", "item")
        .count()
    )
    rows = term_counts.toArrow().sort_by("term")
    encoded_terms = (
        rows["term"].combine_chunks().cast(pa.large_string()).dictionary_encode()
    )
    query_ids, query_indices = np.unique(rows["item"].to_numpy(), return_inverse=True)
    offsets = np.searchsorted(
        encoded_terms.indices.to_numpy(), np.arange(len(encoded_terms.dictionary) + 1)
    )
    return encoded_terms.dictionary, _Postings(
        query_ids, offsets, query_indices, rows["count"].to_numpy()
    )


def _build_bags_of_words(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's total term count and bag of words: sorted in-vocabulary term ids and their counts."""
    vocabulary = shared.value
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(TERM_BYTE_TABLE[data])]
        tokens = split_words(
            pa.Array.from_buffers(pa.large_string(), len(batch), buffers)
        )
        term_ids = (
            pc.index_in(tokens.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[tokens.ids]
        )
        keys, counts = np.unique(
            (offsets_to_segment_ids(tokens.offsets) << 32 | term_ids)[term_ids >= 0],
            return_counts=True,
        )
        bag_offsets = np.searchsorted(keys, np.arange(len(batch) + 1) << 32).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_terms": np.diff(tokens.offsets),
                "terms": pa.ListArray.from_arrays(
                    bag_offsets, (keys & 0xFFFFFFFF).astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(
                    bag_offsets, counts.astype(np.int32)
                ),
            }
        )


def _score_partition(
    shared: Broadcast, k1: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top ``k`` classes per query, ranked by score and then by lowest member id.

    These contain the partition's top ``k`` documents, since every higher-ranked class has at least one document
    that outranks all members of a lower-ranked class.
    """
    (postings, idf_weights), top_classes = shared.value, None
    min_scores = np.ones(len(postings.items), np.int64)
    for classes in (
        batch_slice
        for batch in batches
        for batch_slice in _slice_for_scoring(batch, postings)
    ):
        scores = _compute_bm25_scores(classes, postings, idf_weights, k1)
        if len(classes) > k:
            min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=0)[-k])
        class_indices, query_indices = np.nonzero(scores >= min_scores)
        members = classes["members"].take(class_indices)
        candidates = pa.record_batch(
            {
                "item": query_indices,
                "score": scores[class_indices, query_indices],
                "members": members,
            }
        )
        top_classes = (
            candidates
            if top_classes is None
            else pa.concat_batches([top_classes, candidates])
        )

        query_indices = top_classes["item"].to_numpy()
        scores = top_classes["score"].to_numpy()
        order = np.lexsort(
            (
                pc.list_element(top_classes["members"], 0)
                .fill_null(MAX_DOC_ID)
                .to_numpy(),
                -scores,
                query_indices,
            )
        )
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        min_scores[query_indices[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        top_classes = top_classes.take(order[ranks < k])
    if top_classes is not None:
        yield top_classes.set_column(
            0, "item", pa.array(postings.items[top_classes["item"].to_numpy()])
        )


def _slice_for_scoring(
    classes: pa.RecordBatch, postings: _Postings
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``SCORES_PER_SLICE`` scores, exceeding that by at most one class."""
    cumulative_postings = lengths_to_offsets(
        np.diff(postings.offsets)[classes["terms"].flatten().to_numpy()]
    )
    bag_starts = lengths_to_offsets(classes["terms"].value_lengths().to_numpy())[:-1]
    slice_ids = (
        cumulative_postings[bag_starts] + len(postings.items) * np.arange(len(classes))
    ) // SCORES_PER_SLICE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(classes)]
    ):
        yield classes.slice(start, end - start)


def _compute_bm25_scores(
    classes: pa.RecordBatch, postings: _Postings, idf_weights: np.ndarray, k1: int
) -> np.ndarray:
    """Return the class-by-query score matrix, visiting only the terms that each pair has in common."""
    class_indices = classes["terms"].value_parent_indices().to_numpy()
    terms = classes["terms"].flatten().to_numpy()
    counts = classes["counts"].flatten().to_numpy().astype(np.int64)
    term_scores = idf_weights[terms] * (
        10**9 * counts // (1000 * counts + k1 * classes["m"].to_numpy()[class_indices])
    )
    n_postings = postings.offsets[terms + 1] - postings.offsets[terms]
    posting_indices = concat_ranges(postings.offsets[terms], n_postings)
    scores = np.zeros(len(classes) * len(postings.items), np.int64)
    flat_indices = (
        np.repeat(class_indices * len(postings.items), n_postings)
        + postings.places[posting_indices]
    )
    np.add.at(
        scores,
        flat_indices,
        np.repeat(term_scores, n_postings) * postings.repeats[posting_indices],
    )
    return scores.reshape(len(classes), -1)
