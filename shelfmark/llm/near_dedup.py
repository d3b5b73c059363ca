"""Near-duplicate detection: MinHash LSH for candidates, b-bit signatures to filter, full shingle sets to verify.

Documents with identical shingle sets are merged first. Two passes then resolve the buckets without
materializing all of their pairs:

1. Compare each member with its bucket's pivot (the lowest id). This connects a near-duplicate cluster
   of any size in linear work.
2. In buckets that still span several components, compare the cross-component pairs in tiles of bounded
   size. Each task returns only a spanning forest of the edges it verifies.

Templated texts create large buckets without meeting the similarity threshold. Members of these buckets are
re-bucketed by their rarest shingles (prefix filtering), which only separates pairs that cannot match. Every
pair that shares a band is therefore connected, compared or provably dissimilar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.arrays import iter_group_batches, slice_batches_by_bytes
from shelfmark.llm.components import connected_components
from shelfmark.llm.corpus import (
    doc_id,
    repartition_and_sort,
    select_id_and_text,
    save,
    variant,
    row_as_struct,
)
from shelfmark.llm.minhash import SKETCH_SCHEMA, MinHash
from shelfmark.llm.prefix_filter import rare_shingle_buckets

SLICE_BYTES = 2 << 20

# A document takes one extra block slot per this many shingles, which bounds the amount of text in a tile.
SHINGLES_PER_SLOT = 2048

# Up to this many blocks of open members, comparing a bucket's signatures is cheaper than prefix filtering.
MAX_OPEN_BLOCKS = 4

# A member is "settled" if it is in its bucket's largest component, and "open" otherwise. A pair is compared if
# at least one member is open and at least one is a leader. In an LSH bucket, every member is a leader.
OPEN_LEADER, OPEN_FOLLOWER, SETTLED_LEADER, SETTLED_FOLLOWER = KINDS = range(4)
COMPARABLE_KINDS = {
    OPEN_LEADER: KINDS,
    OPEN_FOLLOWER: (OPEN_LEADER, SETTLED_LEADER),
    SETTLED_LEADER: (OPEN_LEADER, OPEN_FOLLOWER),
    SETTLED_FOLLOWER: (OPEN_LEADER,),
}

# Join key that identifies one version of a document's text.
VERSION_KEY = ["node", "variant"]


def find_near_copies(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents share an edge if their shingle sets meet the ``minhash`` similarity threshold. ``component_id``
    is the smallest id in the connected component, and that document is marked ``kept``. There are no false
    positives, and ``minhash`` bounds the false negative rate. ``block_size`` limits the tile dimensions and
    does not affect the result.

    Null, empty or blank texts have no shingles and no edges. Rows with a null id also have no edges and are
    kept with a null component. Rows that share an id form one document with the edges of all its texts.
    Empty input returns an empty result. Long texts are not truncated, and other columns are ignored.
    """
    texts = select_id_and_text(docs).select("*", variant())
    sketches = save(
        texts.mapInArrow(
            partial(_compute_sketches, minhash),
            f"doc_id long, variant long, {SKETCH_SCHEMA}",
        ),
        "sketches",
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    by_shingle_set = valid_sketches.groupBy(
        "digest", "n_shingles", "signature", "buckets"
    )
    representative_cols = F.min("doc_id").alias("node"), min_by(
        "variant", "doc_id"
    ).alias("variant")
    nodes = save(
        by_shingle_set.agg(*representative_cols, count("*").alias("n")), "distinct-sets"
    )
    exact_match_edges = valid_sketches.join(nodes.filter("n > 1"), "digest").select(
        "doc_id", "node"
    )

    members, candidates = _find_candidates(nodes, texts)
    pivot_components = connected_components(_pivot_links(members, candidates, minhash))
    tiles = _tiles(
        _find_unresolved_members(
            members, pivot_components, candidates, minhash, block_size
        )
    )
    tile_edges = _find_tile_edges(tiles, candidates, minhash)
    components = connected_components(
        pivot_components.union(tile_edges).union(exact_match_edges)
    )

    component = coalesce("component", "doc_id")
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), earlier: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``find_near_copies`` keeps, deduplicated by id and text.

    ``earlier`` holds the ``doc_id`` and ``text`` of previous versions of these documents, which also add edges.
    """
    versions = (
        docs
        if earlier is None
        else select_id_and_text(docs).union(select_id_and_text(earlier))
    )
    duplicate_ids = (
        find_near_copies(versions, minhash).filter("NOT kept").select("doc_id")
    )
    keyed_docs = docs.select(
        row_as_struct(), doc_id(), xxhash64("text").alias("variant")
    )
    return (
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "variant"])
        .select("row.*")
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                **minhash.sketch(batch["text"]),
            }
        )


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of multi-node buckets with their ``pivot``, and a ``signature`` and ``text`` lookup."""
    n_slots = expr(f"1 + n_shingles div {SHINGLES_PER_SLOT}").alias("places")
    node_buckets = nodes.select("node", n_slots, explode("buckets").alias("bucket"))
    id_ranges = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = save(id_ranges.filter("pivot < last").drop("last"), "pivots")
    members = save(node_buckets.join(pivots, "bucket"), "bucket-members")
    candidates = (
        nodes.select(*VERSION_KEY, "signature")
        .join(members, "node", "left_semi")
        .join(texts.withColumnRenamed("doc_id", "node"), VERSION_KEY)
        .distinct()
    )
    return members, save(candidates, "candidates")


def _pivot_links(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges between bucket members and their pivots."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"], batch["pivot_text"])
            is_match = [minhash.links(pa.array(pair))[0, 1] for pair in pairs]
            yield batch.select(["node", "pivot"]).filter(pa.array(is_match, pa.bool_()))

    def join_pair_values(
        pairs: DataFrame, join_keys: list[str], column: str
    ) -> DataFrame:
        node_values = candidates.select(*VERSION_KEY, column)
        pivot_values = node_values.toDF("pivot", "pivot_variant", f"pivot_{column}")
        return pairs.join(node_values, join_keys).join(
            pivot_values, pivot_values.columns[: len(join_keys)]
        )

    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    estimate = minhash.estimate(col("signature"), col("pivot_signature"))
    candidate_pairs = join_pair_values(pairs, ["node"], "signature").filter(
        estimate >= minhash.min_estimate
    )
    with_texts = join_pair_values(
        candidate_pairs.drop("signature", "pivot_signature"), VERSION_KEY, "text"
    )
    return with_texts.mapInArrow(verify_pairs, "node long, pivot long")


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    block_size: int,
) -> DataFrame:
    """Return the members of buckets that still have pairs to compare, joined with their bucket's layout."""
    labelled = members.join(components, "node", "left").select(
        "bucket",
        "node",
        "places",
        coalesce("component", "node").alias("component"),
        lit(True).alias("leads"),
    )
    layouts = _compute_bucket_layouts(labelled, block_size)
    is_oversized = col("n_blocks")[OPEN_LEADER] > MAX_OPEN_BLOCKS
    if oversized_cost := _count_tiles(layouts.filter(is_oversized)):
        nodes_to_rebucket = labelled.join(
            layouts.filter(is_oversized), "bucket", "left_semi"
        ).select("node", "places", "component")
        nodes_to_rebucket = save(
            nodes_to_rebucket.groupBy("node", "component").agg(
                F.max("places").alias("places")
            ),
            "crowd",
        )
        shingle_buckets = rare_shingle_buckets(
            candidates.drop("signature").join(nodes_to_rebucket, "node", "left_semi"),
            minhash,
        )
        shingle_members = save(
            shingle_buckets.join(nodes_to_rebucket, "node"), "shingle-members"
        )
        shingle_layouts = _compute_bucket_layouts(shingle_members, block_size)
        if (
            _count_tiles(shingle_layouts.filter(array_max("n_blocks") > 1))
            < oversized_cost
        ):
            return labelled.join(layouts.filter(~is_oversized), "bucket").unionByName(
                shingle_members.join(shingle_layouts, "bucket")
            )
    return labelled.join(layouts, "bucket")


def _compute_bucket_layouts(members: DataFrame, block_size: int) -> DataFrame:
    """Return the ``largest`` component and ``n_blocks`` per member kind for each bucket with pairs to compare."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("places").alias("size"),
        F.sum(col("places") * col("leads").cast("int")).alias("leading"),
    )
    largest = F.max(struct("size", "component", "leading"))
    open_leader_slots = F.sum("leading") - largest["leading"]
    slots_by_kind = {
        OPEN_LEADER: open_leader_slots,
        OPEN_FOLLOWER: F.sum("size") - largest["size"] - open_leader_slots,
        SETTLED_LEADER: largest["leading"],
        SETTLED_FOLLOWER: largest["size"] - largest["leading"],
    }
    layouts = component_sizes.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        array(*(ceil(slots_by_kind[kind] / block_size) for kind in KINDS)).alias(
            "n_blocks"
        ),
        ((count("*") > 1) & (F.sum("leading") > 0)).alias("mixed"),
    )
    return save(layouts.filter("mixed").drop("mixed"), "mixed-buckets")


def _count_tiles(layouts: DataFrame) -> int:
    """Count the ordered pairs of comparable blocks in these buckets, as a measure of comparison cost."""
    n_blocks = col("n_blocks")
    n_block_pairs = sum(
        n_blocks[kind] * n_blocks[other_kind]
        for kind in KINDS
        for other_kind in COMPARABLE_KINDS[kind]
    )
    return layouts.agg(F.sum(n_block_pairs)).first()[0] or 0


def _tiles(members: DataFrame) -> DataFrame:
    """Return ``tile``, ``node``, ``component`` and ``side`` rows that cover every pair still to be compared.

    Each bucket's members are hashed into blocks of a single kind. A tile is a pair of blocks of comparable
    kinds, or a block paired with itself (side 0). Identical tiles from different buckets are deduplicated.
    """
    n_blocks = col("n_blocks")
    block_offsets = array(
        *(
            sum((n_blocks[prev_kind] for prev_kind in range(kind)), lit(0).cast("long"))
            for kind in KINDS
        )
    )

    def get_block_ids(kind: int) -> Column:
        block_ids = sequence(
            block_offsets[kind], block_offsets[kind] + n_blocks[kind] - 1
        )
        return when(n_blocks[kind] > 0, block_ids).otherwise(array())

    member_kind = 2 * (col("component") == col("largest")).cast("int") + (
        ~col("leads")
    ).cast("int")
    partner_blocks = coalesce(
        *(
            when(
                member_kind == kind, concat(*map(get_block_ids, COMPARABLE_KINDS[kind]))
            )
            for kind in KINDS
        )
    )
    block = (
        block_offsets[member_kind] + pmod(xxhash64("node"), n_blocks[member_kind])
    ).alias("block")
    blocks = members.select(
        "bucket", "node", "component", block, explode(partner_blocks).alias("partner")
    )
    side = signum(col("block") - col("partner")).cast("int").alias("side")
    tiles = blocks.groupBy(
        "bucket", least("block", "partner"), greatest("block", "partner")
    ).agg(array_sort(collect_set(struct("node", "component", side))).alias("members"))
    return (
        tiles.select("members")
        .distinct()
        .select(xxhash64("members").alias("tile"), inline("members"))
    )


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges between components. Texts are joined only for members of a candidate pair."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in iter_group_batches(batches, "tile"):
            if len(candidate_rows := np.unique(_find_candidate_pairs(tile, minhash))):
                yield tile.take(candidate_rows)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_group_batches(batches, "tile"):
            pairs = _find_candidate_pairs(tile, minhash)
            labels = tile["component"].to_numpy().copy()
            edges = []
            for left, right in pairs[minhash.links(tile["text"])[*pairs.T]].tolist():
                if labels[left] != labels[right]:
                    edges.append((labels[left], labels[right]))
                    labels[labels == labels[right]] = labels[left]
            if edges:
                yield pa.record_batch(list(np.array(edges).T), ["node", "other"])

    with_signatures = tiles.join(candidates.select(*VERSION_KEY, "signature"), "node")
    candidate_members = repartition_and_sort(with_signatures, "tile").mapInArrow(
        filter_candidates, with_signatures.schema
    )
    with_texts = candidate_members.join(
        candidates.select(*VERSION_KEY, "text"), VERSION_KEY
    )
    return repartition_and_sort(with_texts, "tile", "node").mapInArrow(
        verify_pairs, "node long, other long"
    )


def _find_candidate_pairs(tile: pa.RecordBatch, minhash: MinHash) -> np.ndarray:
    """Return the tile's cross-component row index pairs whose estimated similarity is at least ``min_estimate``."""
    signatures = (
        tile["signature"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    sides = tile["side"].to_numpy()
    labels = tile["component"].to_numpy()
    pairs = np.argwhere((sides[:, None] == -sides) & (labels[:, None] < labels))
    estimates = minhash.estimates(signatures[pairs[:, 0]], signatures[pairs[:, 1]])
    return pairs[estimates >= minhash.min_estimate]
