"""Top-k similarity search between bounded blocks of vectors, using matrix multiplication within a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.functions.matrices import (
    UnitVectors,
    group_indices_by_value,
    iter_slices,
    true_indices,
)
from shelfmark.functions.vectors import SCORE_SCALE

# Maximum number of queries, and of candidates, scored per batch.
MATMUL_BATCH_SIZE = 512

# Merge shortlists into each query's top k once the buffered matches exceed both this and the number already kept.
MATCHES_PER_MERGE = 1 << 16

# With at least this many queries, deduplicating candidates is cheaper than scoring the duplicates.
MANY_QUERIES = 256

ArrowRows = pa.Table | pa.RecordBatch


class Matches(NamedTuple):
    """Parallel arrays: query index within its block, candidate id, cosine similarity and candidate tag."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    tags: np.ndarray


NO_MATCHES = Matches(
    np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
)


class Candidates:
    """Candidate rows with ``id`` and ``embedding``, plus ``list_id`` and ``path`` when queries filter on them.

    If ``width`` is given, rows whose vector doesn't have that many finite entries are dropped. The numeric
    ``tag`` column is passed through to each candidate's matches.
    """

    def __init__(self, rows: ArrowRows, width: int | None = None):
        if width is None:
            self.units = UnitVectors(rows["embedding"])
        else:
            valid_indices, self.units = UnitVectors.usable(rows["embedding"], width)
            rows = rows.drop_columns("embedding").take(valid_indices)
        self.rows = rows
        self.ids = rows["id"].to_numpy()
        self.tags = rows["tag"].to_numpy()
        self.by_list = (
            group_indices_by_value(rows["list_id"].to_numpy())
            if "list_id" in rows.schema.names
            else {}
        )

    def under(self, folder: str | None) -> np.ndarray:
        """Return the indices of rows whose path starts with ``folder``, or of all rows if it is ``None``."""
        return (
            np.arange(len(self.ids))
            if folder is None
            else true_indices(pc.starts_with(self.rows["path"], folder))
        )


class Queries:
    """Query rows with ``embedding``, ``k``, ``threshold`` and an optional ``lists`` or ``folder`` filter."""

    def __init__(self, rows: ArrowRows):
        self.rows = rows
        self.units = UnitVectors(rows["embedding"])
        self.width = self.units.width
        self.k = rows["k"].to_numpy()
        self._least_level = np.rint(
            np.clip(rows["threshold"].to_numpy(), -2, 2) * SCORE_SCALE
        )

        lists = (
            rows["lists"]
            if "lists" in rows.schema.names
            else pa.nulls(len(rows), pa.list_(pa.int64()))
        )
        query_indices = pc.list_parent_indices(lists).to_numpy()
        probes = group_indices_by_value(pc.list_flatten(lists).to_numpy())
        self._by_list = {
            list_id: query_indices[indices] for list_id, indices in probes.items()
        }

        folders = (
            rows["folder"].to_pylist()
            if "folder" in rows.schema.names
            else [None] * len(rows)
        )
        self._by_folder: dict[str | None, list[int]] = {}
        for row in true_indices(lists.is_null()):
            self._by_folder.setdefault(folders[row], []).append(row)

    def best_matches(
        self, candidates: Candidates, earlier: Matches = NO_MATCHES
    ) -> Matches:
        """Return each query's top ``k`` from the candidates that meet its threshold and the ``earlier`` matches.

        The result is sorted by query, then by descending score, then by ascending id.
        """
        buffered, n_buffered = [earlier], 0
        for shortlist in self._shortlists(candidates):
            buffered.append(shortlist)
            n_buffered += len(shortlist.ids)
            if n_buffered > max(MATCHES_PER_MERGE, len(buffered[0].ids)):
                buffered = [
                    self._best_of(Matches(*map(np.concatenate, zip(*buffered))))
                ]
                n_buffered = 0
        return self._best_of(Matches(*map(np.concatenate, zip(*buffered))))

    def match_lists(self, matches: Matches) -> pa.ListArray:
        """Group matches into one ``(id, score, tag)`` list per query; they must already be sorted by query."""
        rows, *fields = matches
        offsets = np.searchsorted(rows, np.arange(len(self.rows) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["id", "score", "tag"])
        )

    def match_table(self, matches: Matches) -> pa.Table:
        """Convert matches to a table with columns ``query_id, k, id, score, tag``."""
        rows, *fields = matches
        columns = [self.rows["query_id"].take(rows), self.k[rows], *fields]
        return pa.table(columns, ["query_id", "k", "id", "score", "tag"])

    def _scopes(
        self, candidates: Candidates
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of queries that share a filter, paired with the indices of the candidates that pass it."""
        if len(candidates.ids) == 0:
            return
        for folder, rows in self._by_folder.items():
            yield np.array(rows), candidates.under(folder)
        for list_id in self._by_list.keys() & candidates.by_list.keys():
            yield self._by_list[list_id], candidates.by_list[list_id]

    def _shortlists(self, candidates: Candidates) -> Iterator[Matches]:
        """Yield the top matches for each batch of queries and candidates."""
        for rows, candidate_indices in self._scopes(candidates):
            if len(rows) >= MANY_QUERIES:
                candidate_indices = _drop_excess_duplicates(
                    candidates, candidate_indices, self.k[rows].max()
                )
            # Each batch is shortlisted to its largest k, so batch queries with similar k together.
            rows = rows[np.argsort(self.k[rows], kind="stable")]
            for columns in iter_slices(len(candidate_indices), MATMUL_BATCH_SIZE):
                candidate_batch = [
                    values[candidate_indices[columns]]
                    for values in (candidates.ids, candidates.units, candidates.tags)
                ]
                yield from (
                    self._shortlist(rows[batch], *candidate_batch)
                    for batch in iter_slices(len(rows), MATMUL_BATCH_SIZE)
                )

    def _shortlist(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        unit_vectors: np.ndarray,
        tags: np.ndarray,
    ) -> Matches:
        scores = self.units[rows] @ unit_vectors.T
        quantized_scores = np.rint(scores * SCORE_SCALE)
        keep_mask = quantized_scores >= self._least_level[rows, None]
        max_k = self.k[rows].max()
        if max_k < len(ids):
            # Break ties with a fractional offset by id, so duplicate vectors can't inflate the shortlist.
            quantized_scores -= np.argsort(np.argsort(ids)) / len(ids)
            keep_mask &= (
                quantized_scores
                >= np.partition(quantized_scores, -max_k, axis=1)[:, -max_k, None]
            )
        row, column = np.nonzero(keep_mask)
        return Matches(rows[row], ids[column], scores[row, column], tags[column])

    def _best_of(self, matches: Matches) -> Matches:
        """Select each query's top ``k`` matches.

        A fast integer sort finds each query's cutoff; only matches that meet it are also sorted by id.
        """
        rows, ids, scores, _ = matches
        sort_keys = (rows.astype(np.int64) << 32) - np.rint(
            scores * SCORE_SCALE
        ).astype(np.int64)
        counts = np.bincount(rows, minlength=len(self.k))
        cutoff_indices = np.cumsum(counts) - counts + np.minimum(counts, self.k) - 1
        within_cutoff = np.flatnonzero(
            sort_keys <= np.sort(sort_keys)[cutoff_indices[rows]]
        )
        order = within_cutoff[
            np.lexsort((ids[within_cutoff], sort_keys[within_cutoff]))
        ]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k_indices = order[ranks < self.k[rows[order]]]
        return Matches(*(column[top_k_indices] for column in matches))


def _drop_excess_duplicates(
    candidates: Candidates, candidate_indices: np.ndarray, max_k: int
) -> np.ndarray:
    """Keep the ``max_k`` lowest-id copies of each vector, since no other copy can reach a query's top ``max_k``."""
    counts = Counter()
    kept_indices = []
    sorted_indices = candidate_indices[np.argsort(candidates.ids[candidate_indices])]
    for batch in iter_slices(len(sorted_indices)):
        for index, vector in zip(
            sorted_indices[batch], candidates.units.unscaled(sorted_indices[batch])
        ):
            digest = sha256(vector).digest()
            counts[digest] += 1
            if counts[digest] <= max_k:
                kept_indices.append(index)
    return np.array(kept_indices, np.int64)
