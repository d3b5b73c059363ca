"""Exact deduplication against a persistent index of text digests, using only Spark's built-in functions.

The index is a Parquet table, bucketed and sorted by digest. Each incoming batch is deduplicated by digest and
sort-merge anti-joined with the index, and the remaining rows are appended. Only the batch is shuffled,
regardless of the index size, and the text itself is never shuffled.

The index is append-only. A higher-ranked duplicate that arrives later is also appended, and the top-ranked row
per digest is canonical. The index therefore selects the same documents regardless of ingestion order.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from shelfmark.llm.corpus import (
    ASCII_WHITESPACE,
    MAX_DOC_ID,
    ROW_KEY,
    doc_id,
    row_key_columns,
    save,
    text_or_empty,
    variant,
    row_as_struct,
)
from shelfmark.sources.filesystem import Location

CREATE_INDEX_SQL = """
CREATE TABLE IF NOT EXISTS {table} (digest BINARY, doc_id BIGINT, n_chars INT) USING parquet
OPTIONS (compression 'zstd')
CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS
LOCATION '{folder}'
"""


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Scan the texts once and materialize each row's ``doc_id``, ``n_chars`` and ``digest``.

    The digest is the SHA-256 of the text with ASCII whitespace removed. ``row`` is a unique row id, ``part``
    the input partition id and ``variant`` a hash of the original text.
    """
    normalized_text = text_or_empty()
    for char in ASCII_WHITESPACE:
        normalized_text = replace(normalized_text, lit(char))
    digests = docs.select(
        doc_id(),
        length(text_or_empty()).alias("n_chars"),
        unhex(sha2(normalized_text, 256)).alias("digest"),
        monotonically_increasing_id().alias("row"),
        spark_partition_id().alias("part"),
        variant(),
    )
    return save(digests, "digests")


@dataclass(frozen=True)
class DigestIndex:
    """Persistent mapping from each ingested digest to its canonical document. Concurrent writers are not supported."""

    spark: SparkSession
    table: str
    n_buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, n_buckets: int | None = None
    ) -> DigestIndex:
        """Open the index in ``folder`` from any session, creating an empty one if none exists.

        ``n_buckets`` is fixed when the index is created and defaults to the number of shuffle partitions.
        Each bucket is read by a single task, so allow one bucket for every few million expected documents.
        """
        layout_file = Location(spark, f"{folder}/layout.json")
        if not layout_file.exists():
            n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            layout_file.publish_text(json.dumps({"n_buckets": n_buckets}))
        n_buckets = json.loads(layout_file.read_text())["n_buckets"]
        path = Location(spark, f"{folder}/digests").qualified()
        table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
        spark.sql(
            CREATE_INDEX_SQL.format(
                table=table, n_buckets=n_buckets, folder=path.replace("'", "\\'")
            )
        )
        return cls(spark, table, n_buckets)

    def unseen(self, digests: DataFrame, supersede: bool = True) -> DataFrame:
        """Return each digest's canonical row if the digest is new or, with ``supersede``, it outranks the indexed rows."""
        # Materialize to discard the batch's partitioning, which Spark might otherwise prefer to the index buckets.
        incoming = save(_select_canonical_rows(digests), "delivery").alias("arriving")
        existing = self._rows().alias("known")
        join_condition = col("arriving.digest") == col("known.digest")
        if supersede:
            join_condition &= _dedup_sort_key("known.") <= _dedup_sort_key("arriving.")
        return incoming.join(existing.hint("merge"), join_condition, "left_anti")

    def add(self, digests: DataFrame, supersede: bool = True) -> None:
        """Append the ``unseen`` rows. Idempotent: retrying an interrupted batch writes only the missing rows."""
        self.unseen(digests, supersede).write.insertInto(self.table)

    def keepers(self) -> DataFrame:
        """Return each ``digest`` with the ``doc_id`` and ``n_chars`` of its canonical document, without a shuffle.

        Add the result to a new index to drop superseded rows, compact small files or change the bucket count.
        """
        return _select_canonical_rows(self._rows())

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Annotate already indexed rows with ``keep_id``, ``kept`` and ``group_size`` (counted within ``digests``).

        Results are joined back on digest and input partition, so a heavily duplicated text does not skew the join.
        """
        sort_key = struct(_dedup_sort_key().alias("preference"), "row")
        partition_stats = digests.groupBy("digest", "part").agg(
            count("*").alias("n"), F.min(sort_key).alias("first")
        )
        digest_stats = partition_stats.groupBy("digest").agg(
            F.sum("n").alias("group_size"),
            F.min("first").alias("first"),
            collect_list("part").alias("parts"),
        )
        canonical = self.keepers().select(
            "digest", col("doc_id").alias("keep_id"), _dedup_sort_key().alias("wanted")
        )
        decisions = (
            digest_stats.repartition(self.n_buckets, "digest")
            .join(canonical.hint("merge"), "digest", "left")
            .select(
                "digest",
                explode("parts").alias("part"),
                "keep_id",
                "group_size",
                when(col("first.preference") == col("wanted"), col("first.row")).alias(
                    "kept_row"
                ),
            )
        )
        annotated = digests.join(decisions.hint("merge"), ["digest", "part"])
        return annotated.withColumn(
            "kept", col("row").eqNullSafe(col("kept_row"))
        ).drop("kept_row")

    def _rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, n_deliveries: int = 1
) -> DataFrame:
    """Add the documents to the index; return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after removing ASCII whitespace. Across ``docs`` and the index, the canonical
    document has the most code points, with ties broken by smallest id. ``group_size`` counts the matching rows in
    ``docs``. A backlog is appended in ``n_deliveries`` evenly sized batches, each a separate job, so that an
    interruption loses at most one. The number of batches does not affect the result.

    Null text is treated as empty, and so matches every blank text. Null ids sort last. Every row is counted,
    including repeated rows, and exactly one of any fully tied rows is kept. Empty input gives an empty
    result. Long texts are not truncated, and other columns are ignored.
    """
    results = _added(docs, index, n_deliveries, supersede=True)
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, supersede: bool = False
) -> DataFrame:
    """Add the documents to the index and return the deduplicated rows with all their columns.

    Documents from earlier batches were already emitted, so they remain canonical unless ``supersede`` is set.
    Rerunning a batch returns the same rows. Edge cases are handled as in ``find_exact_duplicates``.
    """
    canonical_keys = (
        _added(docs, index, 1, supersede)
        .filter("kept")
        .select(row_key_columns()[0], "variant")
    )
    keyed_docs = docs.select(row_as_struct(), *row_key_columns())
    return (
        keyed_docs.join(canonical_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _added(
    docs: DataFrame, index: DigestIndex, n_deliveries: int, supersede: bool
) -> DataFrame:
    if n_deliveries < 1:
        raise ValueError("There must be at least one delivery.")
    digests = compute_text_digests(docs)
    for batch_id in range(n_deliveries):
        index.add(digests.filter(pmod("row", lit(n_deliveries)) == batch_id), supersede)
    return index.verdicts(digests)


def _dedup_sort_key(prefix: str = "") -> Column:
    """Build a sort key that puts the canonical row first: longest text, then smallest id, with null ids last."""
    id_col = col(f"{prefix}doc_id")
    return struct(
        (-col(f"{prefix}n_chars")).alias("shortness"),
        id_col.isNull().alias("nameless"),
        coalesce(id_col, lit(MAX_DOC_ID)).alias("doc"),
    )


def _select_canonical_rows(digests: DataFrame) -> DataFrame:
    canonical_row = min_by(struct("doc_id", "n_chars"), _dedup_sort_key())
    return (
        digests.groupBy("digest")
        .agg(canonical_row.alias("best"))
        .select("digest", "best.*")
    )
