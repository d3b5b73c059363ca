"""An IVF index for cosine similarity: chunks are clustered into inverted lists, and centroids route queries to them.

Each entry holds its chunk's id, path and text, with its unit vector packed in ``embedding``. Loaded
entries also expose that vector as a plain array in ``unit``.

A saved version has three Parquet folders: ``centres``, ``entries`` and ``updates``. Each row carries a
``revision``, the number of updates at write time. Only the rows with the latest revision per key are current.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, isnotnull, lit, pmod

from shelfmark.functions.vectors import DEFAULT_DIMENSION, is_valid_vector
from shelfmark.models.fingerprint import EmbedderFingerprint
from shelfmark.models.hashing import Embedder
from shelfmark.operators.changes import upsert_rows
from shelfmark.operators.clustering import train_ivf_lists
from shelfmark.operators.packing import pack_valid_vectors, unpack_to_unit_vector
from shelfmark.operators.routing import CentroidTree
from shelfmark.operators.similarity import ListReader, nearest
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.session import (
    NARROW_ROW_BYTES,
    SizeLimits,
    broadcast_within_limit,
    checkpoint_with_metrics,
)
from shelfmark.sources import folders
from shelfmark.sources.tables import empty_dataframe

DEFAULT_PROBES = 32

# A query probes additional lists until they contain this many entries per requested hit.
ENTRIES_PER_HIT = 16

ROWS_PER_FILE = 32_768
MAX_INDEX_PARTITIONS = 4096

# Maximum number of list id ranges in the predicate used for row group skipping.
MAX_FILTER_RANGES = 64


@dataclass(frozen=True)
class StorageLayout:
    """Physical layout of the entries: adjacent lists share a file, within a bounded number of partitions.

    The partition column is ``shelf``. A search with few queries reads only the partitions of the probed lists.
    An update replaces all entries with the same value in the ``key`` column.
    """

    width: int
    vectors_per_list: int
    lists_per_file: int
    key: str = "id"

    def shelf(self) -> Column:
        """Return the partition value for an entry's ``list_id``."""
        return pmod(self._file_group(), lit(MAX_INDEX_PARTITIONS)).cast("int")

    def holding(self, list_ids: np.ndarray) -> str:
        """Build a SQL predicate for a small set of lists that enables partition pruning and row group skipping."""
        partitions = np.unique(list_ids // self.lists_per_file % MAX_INDEX_PARTITIONS)
        predicate = f"shelf IN ({','.join(map(str, partitions))}) AND list_id IN ({'L,'.join(map(str, list_ids))}L)"
        return predicate if len(list_ids) else "false"

    def arrange(self, entries: DataFrame) -> DataFrame:
        """Co-locate and sort the lists of each output file. Rebalancing splits a list too large for one task."""
        rebalanced = entries.withColumn("_group", self._file_group()).hint(
            "rebalance", "_group"
        )
        return rebalanced.drop("_group").sortWithinPartitions("shelf", "list_id")

    def _file_group(self) -> Column:
        return expr(
            f"(list_id - pmod(list_id, {self.lists_per_file})) div {self.lists_per_file}"
        )


@dataclass(frozen=True)
class VectorIndex:
    """A centroid ``tree`` and its ``entries``, which hold the chunk columns plus ``list_id``.

    ``fingerprint`` identifies the embedder that produced the vectors, as far as it is known. ``reader``
    overrides ``read_lists`` while list caching is active.
    """

    tree: CentroidTree
    entries: DataFrame
    layout: StorageLayout
    fingerprint: EmbedderFingerprint = EmbedderFingerprint()
    folder: str | None = None
    version: folders.Version | None = None
    reader: Callable[[DataFrame, np.ndarray | None], DataFrame] | None = None

    @classmethod
    def learn(
        cls,
        chunks: DataFrame,
        vectors_per_list: int = 10,
        width: int = DEFAULT_DIMENSION,
        embedder: EmbedderFingerprint | str = EmbedderFingerprint(),
        key: str = "id",
    ) -> VectorIndex:
        """Train IVF lists on the chunks with a valid ``embedding`` and index those chunks.

        Training reads only the vectors, and the entries scan ``chunks`` again, so save expensive embeddings first.
        """
        lists = train_ivf_lists(
            pack_valid_vectors(chunks.select("embedding"), width),
            vectors_per_list,
            width,
        )
        n_files = max(
            chunks.sparkSession.sparkContext.defaultParallelism,
            lists.n_vectors / ROWS_PER_FILE,
        )
        layout = StorageLayout(
            width, vectors_per_list, max(1, ceil(lists.n_lists / n_files)), key
        )
        return cls(
            lists.tree,
            lists.assign(pack_valid_vectors(chunks.drop("unit"), width)),
            layout,
            EmbedderFingerprint.of(embedder),
        )

    @classmethod
    def around(
        cls,
        centroids: DataFrame,
        chunks: DataFrame | None = None,
        width: int = DEFAULT_DIMENSION,
    ) -> VectorIndex:
        """Index the chunks, if any, using the given centroids and skipping invalid ones; entries include a ``score``.

        These lists are unbounded in size, so each gets its own partition.
        """
        if chunks is None:
            chunks = empty_dataframe(
                centroids.sparkSession, TABLE_SCHEMAS["embedded_chunks"]
            )
        valid_centroids, metrics = checkpoint_with_metrics(
            centroids.filter(is_valid_vector("centre", width)), n_centres=count("*")
        )
        tree = CentroidTree.flat(valid_centroids, metrics["n_centres"])
        entries = tree.assign(chunks, "id", width=width).filter(isnotnull("list_id"))
        return cls(tree, entries, StorageLayout(width, ROWS_PER_FILE, lists_per_file=1))

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return folders.get_current_version(spark, folder) is not None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Lazily load the latest version in ``folder``; no data is read until the index is searched."""
        if (version := folders.get_current_version(spark, folder)) is None:
            raise FileNotFoundError(f"There is no index in {folder}. Build one first.")
        version_folder, properties = version
        layout = StorageLayout(**properties["layout"])
        tree = CentroidTree.load(
            spark, f"{version_folder}/centres", properties["level_sizes"]
        )
        entries = folders.read_batches(
            spark, f"{version_folder}/entries", properties["schema"]
        )
        if folders.list_committed_batches(spark, f"{version_folder}/updates"):
            updates = folders.read_batches(
                spark, f"{version_folder}/updates", properties["schema"]
            )
            entries = upsert_rows(entries, updates, layout.key, col("revision")).filter(
                isnotnull("list_id")
            )
        entries = entries.drop("revision").withColumn("unit", unpack_to_unit_vector())
        return cls(
            tree,
            entries,
            layout,
            EmbedderFingerprint(**properties["embedder"]),
            folder,
            version,
        )

    def save(self, folder: str) -> VectorIndex:
        """Atomically replace the centroids, entries and embedder in ``folder``, and return the reloaded index.

        Re-saving a loaded index compacts it by dropping superseded entries and merging small batches.
        """
        spark = self.entries.sparkSession
        storage_df = self._stored_form(self.entries, revision=0)
        version_folder = folders.next_version_folder(spark, folder)
        self.tree.save(f"{version_folder}/centres")
        properties = {
            "n_entries": folders.write_batch(
                storage_df, f"{version_folder}/entries", "build", ["shelf"]
            ),
            "schema": storage_df.schema.toNullable().toDDL(),
            "layout": asdict(self.layout),
            "level_sizes": [level.size for level in self.tree.levels],
            "embedder": asdict(self.fingerprint),
        }
        folders.Version(version_folder, properties).switch_to(spark)
        return VectorIndex.load(spark, folder)

    def add(self, entries: DataFrame, batch_id: str | None = None) -> None:
        """Append assigned entries unless ``batch_id`` was already written. They become visible on the next load."""
        self._write(
            entries, "entries", batch_id or str(uuid.uuid4()), self._n_updates()
        )

    def update(self, entries: DataFrame) -> None:
        """Upsert entries by the layout's key. A row with a null ``list_id`` is a tombstone for that key."""
        self._write(entries, "updates", str(uuid.uuid4()), self._n_updates() + 1)

    @property
    def n_saved(self) -> int:
        """The entry count of the loaded version at save time, read from metadata without a scan."""
        return self.version.properties["n_entries"]

    @property
    def centres(self) -> DataFrame:
        """The ``list_id`` and centroid (``centre``) of every list, including empty lists."""
        return self.tree.lists.nodes.select("list_id", "centre")

    @property
    def n_lists(self) -> int:
        return self.tree.lists.size

    @property
    def width(self) -> int:
        return self.layout.width

    @property
    def embedder(self) -> str | None:
        return self.fingerprint.name

    def require_embedder(
        self, embedder: Embedder | EmbedderFingerprint | str | None
    ) -> None:
        """Raise unless the given embedder, or embedder name, is known to match the indexed vectors."""
        self.fingerprint.require(embedder, "index")

    def read_lists(
        self, lists: DataFrame, list_ids: np.ndarray | None = None
    ) -> DataFrame:
        """Return the entries for each ``list_id`` in ``lists``, clustered by list.

        A saved index also joins on ``shelf`` to enable dynamic partition pruning.
        That can't skip row groups, so pass the matching ``list_ids`` too when they are available.
        """
        entries = self.entries
        n_bytes = self.n_lists * NARROW_ROW_BYTES
        if list_ids is not None:
            entries = entries.filter(_build_range_filter(list_ids))
        if (
            list_ids is not None
            and len(list_ids) * NARROW_ROW_BYTES
            <= SizeLimits.of(lists.sparkSession).broadcast_bytes
        ):
            n_bytes = len(list_ids) * NARROW_ROW_BYTES
        else:
            lists = lists.distinct()
        if self.folder is None:
            matched_entries = entries.join(
                broadcast_within_limit(lists, n_bytes), "list_id", "left_semi"
            )
            return matched_entries.hint("rebalance", "list_id").sortWithinPartitions(
                "list_id"
            )
        # Dynamic partition pruning applies only if the other side of the join has a filter.
        list_partitions = lists.withColumn("shelf", self.layout.shelf()).filter(
            "shelf >= 0"
        )
        return entries.join(
            broadcast_within_limit(list_partitions, n_bytes),
            ["shelf", "list_id"],
            "left_semi",
        )

    @contextmanager
    def keeping_lists(self) -> Iterator[VectorIndex]:
        """Yield a copy of this index for repeated searches that caches each list when it is first probed."""
        cache = _ListCache(self)
        try:
            yield replace(self, reader=cache.read)
        finally:
            cache.release()

    def assign(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows with a valid embedding, adding the ``list_id`` and ``score`` of the nearest centroid."""
        return self.tree.assign(df, key, width=self.width)

    def route(self, df: DataFrame, key: str, n_probes: int) -> DataFrame:
        """Return the rows with a valid embedding and their ``nearest`` lists, skipping lists empty at build time."""
        return self.tree.route(df, key, n_probes, width=self.width)

    def search(
        self,
        queries: DataFrame,
        n_probes: int | None = DEFAULT_PROBES,
        expand_probes: bool = True,
        beam_width: int | None = None,
    ) -> DataFrame:
        """Rank the entries of the ``n_probes`` lists nearest to each query, or all entries if it is ``None``.

        ``queries`` must have ``query_id``, ``embedding``, ``k`` and optionally ``threshold``. Queries with
        an invalid embedding return no hits. With ``expand_probes``, a query probes additional lists until it has
        enough candidates for its ``k``. ``beam_width`` controls the beam search in ``CentroidTree.route``.
        """
        if n_probes is None:
            queries = pack_valid_vectors(queries, self.width)
        else:
            min_entries = (
                col("k").cast("bigint") * ENTRIES_PER_HIT if expand_probes else None
            )
            routed = self.tree.route(
                queries, "query_id", n_probes, beam_width, min_entries, self.width
            )
            queries = routed.withColumn("lists", col("nearest.id"))
        lists_per_block = SizeLimits.of(queries.sparkSession).task_vectors // (
            2 * self.layout.vectors_per_list
        )
        read_lists = self.reader or self.read_lists
        list_reader = ListReader(
            lambda *args: read_lists(*args).drop("score"), max(1, lists_per_block)
        )
        return nearest(
            queries, self.entries.drop("score", "unit", "shelf"), list_reader
        )

    def _n_updates(self) -> int:
        if self.version is None:
            raise ValueError("This index has not been saved.")
        spark = self.entries.sparkSession
        if (
            folders.get_current_version(spark, self.folder).folder
            != self.version.folder
        ):
            raise RuntimeError(
                f"The index in {self.folder} has been replaced since it was loaded."
            )
        return len(
            folders.list_committed_batches(spark, f"{self.version.folder}/updates")
        )

    def _write(
        self, entries: DataFrame, subfolder: str, batch_id: str, revision: int
    ) -> None:
        storage_df = self._stored_form(entries, revision)
        if mismatched_columns := set(storage_df.drop("revision").dtypes) - set(
            self.entries.dtypes
        ):
            raise ValueError(
                f"The index holds no column like {sorted(mismatched_columns)}."
            )
        folders.write_batch(
            storage_df, f"{self.version.folder}/{subfolder}", batch_id, ["shelf"]
        )

    def _stored_form(self, entries: DataFrame, revision: int) -> DataFrame:
        defaults = {"score": lit(None).cast("double"), "stale": lit(False)}
        with_defaults = entries.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in entries.columns
            }
        )
        storage_df = with_defaults.drop("unit").withColumns(
            {"shelf": self.layout.shelf(), "revision": lit(revision)}
        )
        return self.layout.arrange(storage_df)


class _ListCache:
    """Executor-side cache of the index lists read so far. Lost partitions are re-read.

    A search that exceeds the broadcast limit needs too much of the index to cache, so it reads from storage.
    """

    def __init__(self, index: VectorIndex):
        self._index = index
        self._ids = np.empty(0, np.int64)
        self._entries: list[DataFrame] = []

    def read(self, lists: DataFrame, list_ids: np.ndarray | None) -> DataFrame:
        if list_ids is None or len(list_ids) == 0:
            return self._index.read_lists(lists, list_ids)
        if len(uncached_ids := np.setdiff1d(list_ids, self._ids)):
            ids_df = lists.sparkSession.createDataFrame(
                pa.table({"list_ids": [uncached_ids]})
            )
            new_entries = self._index.read_lists(
                ids_df.select(explode("list_ids").alias("list_id")), uncached_ids
            )
            self._ids = np.union1d(self._ids, uncached_ids)
            self._entries.append(new_entries.drop("unit").persist())
        return reduce(DataFrame.union, self._entries).filter(
            _build_range_filter(list_ids)
        )

    def release(self) -> None:
        for entries in self._entries:
            entries.unpersist()


def _build_range_filter(list_ids: np.ndarray) -> str:
    """Build a SQL predicate covering all ``list_ids`` with a bounded number of ranges, excluding the widest gaps."""
    ids = np.unique(list_ids)
    gaps = np.flatnonzero(np.diff(ids) > 1)
    widest_gaps = np.sort(
        gaps[np.argsort(-np.diff(ids)[gaps])[: MAX_FILTER_RANGES - 1]]
    )
    id_ranges = (
        id_range for id_range in np.split(ids, widest_gaps + 1) if len(id_range)
    )
    return (
        " OR ".join(
            f"list_id >= {id_range[0]}L AND list_id <= {id_range[-1]}L"
            for id_range in id_ranges
        )
        or "false"
    )
