"""Incrementally upsert document changes. Only changed documents are shuffled, embedded and written.

The stores track the latest version of every path, including tombstones. A change that is not newer
is ignored, so late, duplicate and out-of-order changes are safe. A store is plain Parquet: ``built`` holds
the last full build, and ``merged`` holds one batch of upserted versions for each subsequent merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sha2,
    size,
    to_json,
    unhex,
    when,
    xxhash64,
)

from shelfmark.functions.text import local_path
from shelfmark.functions.vectors import DEFAULT_DIMENSION
from shelfmark.models.fingerprint import EmbedderFingerprint
from shelfmark.operators.changes import (
    documents_to_versions,
    filter_newer_versions,
    get_latest_versions,
    version_order,
    upsert_rows,
)
from shelfmark.operators.chunking import TEXT_COLUMN
from shelfmark.operators.embedding import embed, require_same_dimension
from shelfmark.operators.index import VectorIndex
from shelfmark.operators.packing import unpack_to_unit_vector
from shelfmark.plans.build import BuildConfig
from shelfmark.session import (
    NARROW_ROW_BYTES,
    broadcast_within_limit,
    checkpoint_with_metrics,
    prepare_join_lookup,
)
from shelfmark.sources import folders
from shelfmark.sources.tables import as_dataframe

# Stores are hash-partitioned by path, so a single change reads the rows of roughly this many documents.
DOCUMENTS_PER_BUCKET = 4096
MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class DocumentStore:
    """Stores the latest text of every document under ``folder``."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return folders.get_current_version(self.spark, self.folder) is not None

    def rebuild(self, documents: DataFrame | str, n_buckets: int | None = None) -> None:
        """Rebuild the store from a full set of documents. Set ``n_buckets`` if it is expected to grow much larger."""
        documents = as_dataframe(self.spark, documents)
        n_buckets = n_buckets or min(
            MAX_BUCKETS,
            max(MIN_BUCKETS, ceil(documents.count() / DOCUMENTS_PER_BUCKET)),
        )
        bucketed_df = self._rows_for(documents_to_versions(documents)).withColumn(
            "bucket", _bucket_id(n_buckets)
        )
        self._start_from(
            bucketed_df, {"n_buckets": n_buckets, "embedder": asdict(self.embedder)}
        )

    def save_anew(self) -> None:
        """Compact the store into a new version, dropping superseded rows and consolidating small batches."""
        self._start_from(self._rows(), self._version().properties)

    def merge(self, changes: DataFrame | str, batch_id: str | None = None) -> None:
        """Atomically upsert the changes that are newer than the stored versions."""
        changes = as_dataframe(self.spark, changes)
        if not self.exists():
            self.rebuild(changes.limit(0))
        version_folder, properties = self._version()
        EmbedderFingerprint(**properties["embedder"]).require(self.embedder, "store")
        newer_df = filter_newer_versions(
            changes, self._versions_in(self.rows_of(changes))
        )
        bucketed_df = self._rows_for(newer_df).withColumn(
            "bucket", _bucket_id(properties["n_buckets"])
        )
        self._write(
            _rebalance_by_bucket(bucketed_df),
            f"{version_folder}/merged",
            batch_id or str(uuid.uuid4()),
        )

    def rows_of(self, paths_df: DataFrame) -> DataFrame:
        """Return the stored rows for the paths in ``paths_df``, reading only their buckets."""
        keys_df = paths_df.select(
            _bucket_id(self._version().properties["n_buckets"]).alias("bucket"), "path"
        ).distinct()
        keys_df, metrics = checkpoint_with_metrics(
            keys_df,
            buckets=collect_set("bucket"),
            bytes=F.sum(octet_length("path") + NARROW_ROW_BYTES),
        )
        bucket_filter = f"bucket IN ({','.join(map(str, metrics['buckets'] or [-1]))})"
        keys_df = broadcast_within_limit(keys_df.select("path"), metrics["bytes"])
        return self._rows(
            lambda df: df.filter(bucket_filter).join(keys_df, "path", "left_semi")
        )

    @property
    def embedder(self) -> EmbedderFingerprint:
        """Fingerprint of the model that produced the stored vectors; empty if the store has no vectors."""
        return EmbedderFingerprint()

    def versions(self) -> DataFrame:
        """Return the latest ``modification_time`` and ``change_id`` for each path, including deleted paths."""
        return self._versions_in(self._rows())

    def read(self) -> DataFrame:
        """Return the current documents, excluding deleted ones."""
        return (
            self._rows()
            .filter(~col("deleted"))
            .select("path", "modification_time", TEXT_COLUMN, "change_id")
        )

    def _version(self) -> folders.Version:
        if (version := folders.get_current_version(self.spark, self.folder)) is None:
            raise FileNotFoundError(f"There is no store in {self.folder}.")
        return version

    def _rows(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        version_folder, properties = self._version()
        dfs = (
            folders.read_batches(
                self.spark, f"{version_folder}/{subfolder}", properties["schema"]
            )
            for subfolder in ("built", "merged")
        )
        return upsert_rows(*map(prefilter, dfs), "path", version_order())

    def _start_from(self, df: DataFrame, properties: dict) -> None:
        version_folder = folders.next_version_folder(self.spark, self.folder)
        self._write(_rebalance_by_bucket(df), f"{version_folder}/built", "build")
        folders.Version(
            version_folder, {**properties, "schema": df.schema.toNullable().toDDL()}
        ).switch_to(self.spark)

    def _write(self, df: DataFrame, folder: str, batch_id: str) -> None:
        folders.write_batch(df, folder, batch_id, ["bucket"])

    def _rows_for(self, versions_df: DataFrame) -> DataFrame:
        return versions_df

    def _versions_in(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class ChunkStore(DocumentStore):
    """Stores the embedded chunks of the latest version of every document.

    Each version also records ``n_chunks`` and a ``digest`` of the ordered chunk texts. A version with
    no chunks keeps a placeholder row with a null ``chunk_no`` so that it is still tracked.
    """

    recipe: BuildConfig = BuildConfig()

    @cached_property
    def embedder(self) -> EmbedderFingerprint:
        return EmbedderFingerprint.of(self.recipe.embedder)

    def read(self) -> DataFrame:
        """Return the current chunks, keyed by ``path`` and ``chunk_no`` and ready to search or index.

        Each row has its unit vector packed in ``embedding`` and as a plain array in ``unit``. The ``id``
        column is a hash of the key and breaks ties between equal scores.
        """
        return _to_chunk_rows(self._rows()).withColumn("unit", unpack_to_unit_vector())

    def learn_index(self, index_folder: str) -> VectorIndex:
        """Train and save a clustered index of the current chunks. Use ``sync_index`` to keep it up to date."""
        chunks_df = self.read()
        sample_row = chunks_df.select("embedding.width").dropna().first()
        dimension = sample_row["width"] if sample_row else DEFAULT_DIMENSION
        return VectorIndex.learn(
            chunks_df, self.recipe.vectors_per_list, dimension, self.embedder, "path"
        ).save(index_folder)

    def _write(self, df: DataFrame, folder: str, batch_id: str) -> None:
        observation = Observation()
        probe_dimensions = [len(vector) for vector in self.embedder.vectors if vector]
        observed_df = df.observe(
            observation, collect_set("embedding.width").alias("widths")
        )
        folders.write_batch(
            observed_df,
            folder,
            batch_id,
            ["bucket"],
            lambda: require_same_dimension(
                [*probe_dimensions, *observation.get["widths"]]
            ),
        )

    def _rows_for(self, versions_df: DataFrame) -> DataFrame:
        version_cols = ("path", "modification_time", "change_id")
        split_df = versions_df.select(
            *version_cols, self.recipe.splitter.as_udf()(TEXT_COLUMN).alias("chunks")
        )
        summary_cols = {
            "n_chunks": size("chunks"),
            "digest": unhex(sha2(to_json("chunks"), 256)),
        }
        exploded_chunks = posexplode_outer("chunks").alias("chunk_no", "chunk")
        chunks_df = split_df.withColumns(summary_cols).select(
            *version_cols, *summary_cols, exploded_chunks
        )
        return embed(
            chunks_df, "chunk", self.recipe.embedder, self.recipe.batch_size, "packed"
        )

    def _versions_in(self, df: DataFrame) -> DataFrame:
        first_chunks_df = df.filter(isnull("chunk_no") | (col("chunk_no") == 0))
        return first_chunks_df.select(
            "path", "modification_time", "change_id", "n_chunks", "digest"
        )


def refresh_chunks(store: ChunkStore, changes: DataFrame | str) -> DataFrame:
    """Merge the changes and report each path as added, updated, removed or unchanged."""
    before_df = store.versions().selectExpr(
        "path", "n_chunks AS n_before", "digest AS digest_before"
    )
    store.merge(changes)
    joined_df = store.versions().join(before_df, "path", "left").fillna(0, ["n_before"])
    n_before = col("n_before").cast("bigint")
    n_after = col("n_chunks").cast("bigint")
    action = (
        when(
            (n_before + n_after == 0) | (col("digest") == col("digest_before")),
            "unchanged",
        )
        .when(n_before == 0, "added")
        .when(n_after == 0, "removed")
        .otherwise("updated")
    )
    count_cols = {"chunks_before": n_before, "chunks_after": n_after}
    return joined_df.withColumns({"action": action, **count_cols}).select(
        "path", "action", *count_cols
    )


def sync_index(
    store: ChunkStore, index_folder: str, paths_df: DataFrame | None = None
) -> VectorIndex:
    """Sync an index with the store it was trained on, without retraining.

    Entries for the documents in ``paths_df`` are replaced atomically without reading existing entries, so
    the cost scales with the size of the change. The operation is idempotent. If ``paths_df`` is omitted, e.g.
    after a missed run, changed paths are found by comparing one narrow row per document on each side.
    """
    index = VectorIndex.load(store.spark, index_folder)
    index.require_embedder(store.embedder)
    if index.n_lists == 0 or index.layout.key != "path":
        return store.learn_index(index_folder)
    if paths_df is None:
        dfs = store.read(), index.entries
        stored_df, indexed_df = (
            df.filter("chunk_no = 0").select("path", "digest") for df in dfs
        )
        paths_df = (
            stored_df.union(indexed_df)
            .groupBy("path", "digest")
            .count()
            .filter("count = 1")
        )

    changed_df = store.rows_of(paths_df)
    # A path with no new entries still needs its existing entries deleted.
    tombstones_df = changed_df.filter(isnull("embedding")).select("path")
    index.update(
        index.assign(_to_chunk_rows(changed_df), "id").unionByName(
            tombstones_df, allowMissingColumns=True
        )
    )
    return VectorIndex.load(store.spark, index_folder)


def prune(
    spark: SparkSession, index_folder: str, changes: DataFrame | str
) -> VectorIndex:
    """Remove deleted documents from a saved index and mark the entries of changed ones ``stale``.

    The update is atomic and writes only the affected entries. Centroids are unchanged.
    """
    index = VectorIndex.load(spark, index_folder)
    versions_df = as_dataframe(spark, changes).select(
        "path", "modification_time", "change_id", "deleted"
    )
    latest_df = get_latest_versions(versions_df.withColumn("path", local_path("path")))
    latest_df = latest_df.select(col("path").alias("changed_path"), "deleted")
    latest_df = prepare_join_lookup(latest_df, octet_length("changed_path"))

    affected_df = index.entries.join(
        latest_df, local_path("path") == col("changed_path")
    ).drop("changed_path")
    # A tombstone must not retain the deleted entry's text or vector.
    payload_cols = {
        name: when(~col("deleted"), col(name))
        for name in ("chunk", "embedding", "list_id")
    }
    index.update(
        affected_df.filter("deleted OR NOT stale")
        .withColumns({"stale": lit(True), **payload_cols})
        .drop("deleted")
    )
    return VectorIndex.load(spark, index_folder)


def _bucket_id(n_buckets: int) -> Column:
    return pmod(xxhash64("path"), lit(n_buckets)).cast("int")


def _rebalance_by_bucket(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "bucket").sortWithinPartitions("bucket", "path")


def _to_chunk_rows(df: DataFrame) -> DataFrame:
    chunks_df = df.filter(isnotnull("chunk_no")).drop("change_id", "n_chunks", "bucket")
    return chunks_df.withColumn("id", xxhash64("path", "chunk_no"))
