"""Build a Merkle manifest of a corpus and derive a tree version for each modified document.

Each source has its own Merkle tree, and a top-level tree combines their subroots. Trees are partitioned into
aligned blocks: subtrees over ``fanout ** block_height`` consecutive nodes. Each block is one row, and the block
roots are the inputs to the next tier, so hashing a large source is distributed across tasks.

The manifest stores the leaf blocks, each with its ancestor path in ``above``. Nodes reference their children by
digest, which makes the tree persistent (Driscoll et al., 1989): updating a leaf creates a version that copies
its ancestors and shares all other nodes. Path copying only needs the leaf's block and the ancestors stored
with it, so versions never have to be grouped by root.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    forall,
    inline_outer,
    lit,
    map_contains_key,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfmark.functions.binding import bind
from shelfmark.llm.corpus import (
    MAX_DOC_ID,
    doc_id,
    save,
    aggregate_for_skew_join,
    row_as_struct,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A node's ancestors, bottom-up. ``place`` is the zero-based index of the child on the path.
PROOF_PATH_SCHEMA = "array<struct<children:array<string>,place:int>>"
NODES_SCHEMA = "array<struct<digest:string,children:array<string>>>"
DIGEST_PATTERN = r"\A[0-9a-f]{64}\z"


class _TreeShape(NamedTuple):
    fanout: int
    block_height: int

    @property
    def block_size(self) -> int:
        return self.fanout**self.block_height


def build_manifest(
    docs: DataFrame, fanout: int = 3, block_height: int = 5
) -> DataFrame:
    """Build a Merkle manifest of the documents. It can be saved as Parquet and reloaded for use with this module.

    Let H be the lowercase hex SHA-256 of its concatenated inputs. A leaf is H of a row's ``LEAF_FIELDS``, each
    encoded as ``<UTF-8 byte length>:<value>``. Each source's leaves are sorted by id. Groups of ``fanout``
    consecutive nodes, including a partial last group, are hashed level by level until only the ``subroot``
    remains. The subroots, sorted by source in byte order, are reduced to the ``root`` in the same way.
    ``block_height`` limits the row size and does not affect any digest.

    Null fields are encoded as a dash to distinguish them from empty strings. Null sources sort first and null
    ids last. Rows with the same id are sorted by leaf digest, and duplicate rows each get a leaf. Empty input
    returns an empty manifest. Long texts are hashed in full, and other columns are ignored.
    """
    if fanout < 2 or block_height < 1:
        raise ValueError(
            "A node needs at least two children, and a block at least one level."
        )
    shape = _TreeShape(fanout, block_height)
    # Wrap the source in a struct to get a null-safe join key.
    tree_key = struct(col("source").cast("string").alias("source")).alias("tree")
    leaves = docs.select(
        tree_key, doc_id().alias("label"), leaf_digest().alias("digest")
    )
    tiers = _build_tiers(leaves, asc_nulls_last("label"), shape)

    subroots = _get_tree_roots(tiers).select(
        lit(0).alias("tree"), col("tree").alias("label"), "digest"
    )
    upper_tiers = _build_tiers(subroots, asc("label"), shape)
    root = _get_tree_roots(upper_tiers).select(
        "tree",
        array().cast(PROOF_PATH_SCHEMA).alias("above"),
        col("digest").alias("root"),
    )
    source_paths = _explode_block_inputs(
        _propagate_paths(upper_tiers, root, shape), "root"
    ).select(
        col("label").alias("tree"), "above", col("digest").alias("subroot"), "root"
    )
    blocks = _propagate_paths(tiers, save(source_paths, "subroots"), shape)
    output_cols = (
        "tree.source",
        "block",
        col("labels").alias("doc_ids"),
        "levels",
        "above",
        "subroot",
        "root",
        "fanout",
    )
    return save(blocks.select(*output_cols), "manifest")


def leaf_digest() -> Column:
    """Return the leaf digest of a document row."""
    values = (col(name).cast("string") for name in LEAF_FIELDS)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def manifest_nodes(manifest: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``children`` of every internal node. Tree versions can share these nodes."""
    levels = col("levels")
    child_groups = flatten(
        transform(F.slice(levels, 1, size(levels) - 1), _group_children)
    )
    children = manifest.select(
        explode(concat(child_groups, col("above.children"))).alias("children")
    ).distinct()
    return children.select(_hash_digests(col("children")).alias("digest"), "children")


def inclusion_proofs(manifest: DataFrame) -> DataFrame:
    """Return one proof per leaf: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` and ``siblings``."""
    return _build_proofs(manifest).drop("slot")


def with_proofs(
    manifest: DataFrame, docs: DataFrame, column: str = "proof"
) -> DataFrame:
    """Set ``column`` to each row's proof path, so that any subset of a release can be verified independently.

    The proof is null for rows without an exact match in the manifest. Duplicate rows are kept and all get the
    minimum of their paths. Empty input returns an empty result, and other columns pass through unchanged.
    """
    paths = aggregate_for_skew_join(
        inclusion_proofs(manifest), ["leaf"], path=F.min("path")
    )
    joined = docs.select(row_as_struct(), leaf_digest().alias("leaf")).join(
        paths, "leaf", "left"
    )
    passthrough_cols = (
        col("row")[name].alias(name) for name in docs.drop(column).columns
    )
    return joined.select(*passthrough_cols, col("path").alias(column))


def has_valid_proof(root: str, column: str = "proof") -> Column:
    """Return whether the proof in ``column`` verifies a document row against a published ``root``; never null.

    Requires neither the manifest nor a shuffle, and treats the proof as untrusted. Each step's child index must
    be in bounds, otherwise any row would pass. Its children must be well-formed digests, otherwise a document
    containing a digest could be passed off as that digest's parent node.
    """

    def is_valid_step(step: Column) -> Column:
        in_bounds = step["place"].between(0, size(step["children"]) - 1)
        return in_bounds & forall(
            step["children"], lambda child: child.rlike(DIGEST_PATTERN)
        )

    computed_root = bind(
        leaf_digest(),
        lambda leaf: _path_root_digest(_copy_path(col(column), leaf), leaf),
    )
    return (forall(column, is_valid_step) & (computed_root == root)).eqNullSafe(True)


def verify_documents(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the ``inclusion_proofs``, each with a tree version in which only that leaf is updated from ``docs``.

    ``new_leaf`` is the current leaf digest, and ``copied`` holds the path-copied nodes, bottom-up (empty for an
    unchanged leaf). ``folded_root`` is the root recomputed from the new leaf and the original siblings. The
    document is ``verified`` if this matches the manifest's root.

    Rows are matched by id with null-safe equality. For duplicate ids, a leaf is unchanged if any row still
    hashes to it; otherwise it takes the minimum new leaf for that id. Deleted documents have no version and fail
    verification. For ids missing from the manifest, see ``find_unlisted_documents``. Other columns are ignored.
    """
    manifest_leaves = _get_manifest_leaves(manifest)
    current_leaves = save(_get_document_leaves(docs), "present-leaves")
    missing_leaves = manifest_leaves.join(current_leaves, "leaf", "left_anti")
    new_leaves = aggregate_for_skew_join(
        current_leaves.join(manifest_leaves, "leaf", "left_anti"),
        ["doc"],
        new_leaf=F.min("leaf"),
    )
    edits = map_from_entries(collect_list(struct("slot", "new_leaf"))).alias("edits")
    block_edits = (
        missing_leaves.join(new_leaves, "doc", "left").groupBy("address").agg(edits)
    )

    proofs = _build_proofs(
        manifest.withColumn("address", _block_address()).join(
            block_edits, "address", "left"
        ),
        edits=col("edits"),
    )
    leaf, new_leaf = col("leaf"), col("new_leaf")
    versions = proofs.withColumn(
        "copied", when(new_leaf.isNotNull(), _copy_path(col("path"), new_leaf))
    )
    computed_root = _path_root_digest(col("copied"), new_leaf)
    return versions.drop("slot").withColumns(
        {
            "folded_root": computed_root,
            "verified": computed_root.eqNullSafe(col("root")),
            "copied": when(new_leaf == leaf, array()).otherwise(col("copied")),
        }
    )


def find_unlisted_documents(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` and ``leaf`` pairs of rows whose id is not in the manifest."""
    manifest_ids = aggregate_for_skew_join(
        _get_manifest_leaves(manifest), ["doc"], n=count("*")
    )
    return (
        _get_document_leaves(docs)
        .join(manifest_ids, "doc", "left_anti")
        .select("doc_id", "leaf")
    )


def _build_tiers(
    nodes: DataFrame, sort_order: Column, shape: _TreeShape
) -> list[DataFrame]:
    """Build the tiers of blocks, bottom-up, from rows of ``tree``, ``label`` and ``digest``."""
    tiers = []
    nodes = _with_node_positions(nodes, sort_order)
    while True:
        tiers.append(save(_blocks(nodes, shape), "tree-blocks"))
        nodes = (
            tiers[-1]
            .filter("n_blocks > 1")
            .select(
                "tree",
                col("block").alias("position"),
                col("n_blocks").alias("n_nodes"),
                col("labels")[0].alias("label"),
                _block_root().alias("digest"),
            )
        )
        if nodes.isEmpty():
            return tiers


def _with_node_positions(nodes: DataFrame, sort_order: Column) -> DataFrame:
    """Add each node's ``position`` within its tree and the tree's ``n_nodes``, using a distributed sort."""
    # Materialize first, as the sort samples its input. The unique id lets it split identical rows across partitions.
    nodes_with_ids = save(
        nodes.withColumn("row", monotonically_increasing_id()), "tree-inputs"
    )
    position_cols = {"row": monotonically_increasing_id(), "part": spark_partition_id()}
    sorted_nodes = save(
        nodes_with_ids.orderBy("tree", sort_order, "digest", "row").withColumns(
            position_cols
        ),
        "sorted-inputs",
    )
    partition_stats = sorted_nodes.groupBy("tree", "part").agg(
        F.min("row").alias("first_row"), count("*").alias("n")
    )
    tree_window = Window.partitionBy("tree")
    partition_offset = F.sum("n").over(tree_window.orderBy("part")) - col("n")
    partition_stats = partition_stats.withColumns(
        {
            "shift": partition_offset - col("first_row"),
            "n_nodes": F.sum("n").over(tree_window),
        }
    )
    return sorted_nodes.join(partition_stats, ["tree", "part"]).withColumn(
        "position", col("row") + col("shift")
    )


def _blocks(nodes: DataFrame, shape: _TreeShape) -> DataFrame:
    """Return one row per block, with its input ``labels`` and the digests of all its ``levels``."""
    block_size = shape.block_size
    grouped = nodes.groupBy(
        "tree",
        expr(f"position div {block_size}").alias("block"),
        expr(f"(n_nodes + {block_size - 1}) div {block_size}").alias("n_blocks"),
    ).agg(
        sort_array(collect_list(struct("position", "label", "digest"))).alias("inputs")
    )

    def append_parent_level(levels: Column, _: Column) -> Column:
        # A partial last block must keep hashing its single node, because other blocks still have nodes at that level.
        top_level = element_at(levels, -1)
        needs_parent = (size(top_level) > 1) | (col("n_blocks") > 1)
        return when(
            needs_parent,
            array_append(levels, transform(_group_children(top_level), _hash_digests)),
        ).otherwise(levels)

    initial_levels = array("inputs.digest").cast("array<array<string>>")
    levels = aggregate(
        sequence(lit(1), lit(shape.block_height)), initial_levels, append_parent_level
    )
    return grouped.withColumn("fanout", lit(shape.fanout)).select(
        "tree",
        "block",
        "n_blocks",
        "fanout",
        col("inputs.label").alias("labels"),
        levels.alias("levels"),
    )


def _get_tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """Return each tree's root ``digest`` from whichever tier contains it."""
    return (
        reduce(DataFrame.union, tiers)
        .filter("n_blocks = 1")
        .select("tree", _block_root().alias("digest"))
    )


def _propagate_paths(
    tiers: list[DataFrame], roots: DataFrame, shape: _TreeShape
) -> DataFrame:
    """Return the bottom-tier blocks with their ancestor path in ``above`` and their tree's other ``roots`` columns.

    Each block matches exactly one row, from its parent block or from ``roots``, so the joins have no hot keys.
    """
    passthrough_cols = roots.drop("tree", "above").columns
    blocks_with_paths = None
    for blocks in reversed(tiers):
        paths = roots.join(
            blocks.filter("n_blocks = 1").select("tree", "block"), "tree"
        )
        if blocks_with_paths is not None:
            child_block = (col("block") * shape.block_size + col("slot")).alias("block")
            child_paths = _explode_block_inputs(
                blocks_with_paths, "tree", "block", *passthrough_cols
            ).select("tree", child_block, "above", *passthrough_cols)
            paths = paths.unionByName(child_paths)
        blocks_with_paths = blocks.join(paths.hint("merge"), ["tree", "block"])
    return blocks_with_paths


def _explode_block_inputs(
    blocks: DataFrame, *passthrough_cols: str, edits: Column | None = None
) -> DataFrame:
    """Return one row per block input, with its ``slot``, ``label``, ``digest`` and full ancestor path in ``above``.

    If given, ``edits`` maps slots to new digests and adds a ``new_leaf`` column. The output structs are built
    before exploding to avoid copying the whole block into every row.
    """
    levels, fanout = col("levels"), col("fanout")

    def build_input_struct(digest: Column, slot: Column) -> Column:
        def build_path_step(level: Column, height: Column) -> Column:
            index = floor(slot / F.pow(fanout, height)).cast("int")
            children = F.slice(level, index - index % fanout + 1, fanout)
            return struct(children.alias("children"), (index % fanout).alias("place"))

        block_path = transform(F.slice(levels, 1, size(levels) - 1), build_path_step)
        fields = {
            "slot": slot,
            "label": col("labels")[slot],
            "digest": digest,
            "above": concat(block_path, "above"),
        }
        if edits is not None:
            fields["new_leaf"] = when(
                map_contains_key(edits, slot), edits[slot]
            ).otherwise(digest)
        return struct(*(value.alias(name) for name, value in fields.items()))

    return blocks.select(
        *passthrough_cols, inline_outer(transform(levels[0], build_input_struct))
    )


def _build_proofs(manifest: DataFrame, edits: Column | None = None) -> DataFrame:
    leaves = _explode_block_inputs(
        manifest.withColumnRenamed("doc_ids", "labels"), "subroot", "root", edits=edits
    )

    def get_siblings(ancestor: Column) -> Column:
        return F.filter(
            ancestor["children"], lambda _, index: index != ancestor["place"]
        )

    proofs = leaves.withColumnsRenamed(
        {"label": "doc_id", "digest": "leaf", "above": "path"}
    )
    leading_cols = ["doc_id", "leaf", "subroot", "root", "path"]
    return proofs.select(
        *leading_cols,
        flatten(transform("path", get_siblings)).alias("siblings"),
        *proofs.drop(*leading_cols).columns,
    )


def _copy_path(path: Column, leaf: Column) -> Column:
    """Copy and rehash the ancestors of ``leaf`` bottom-up, replacing the child on the path and reusing its siblings."""

    def copy_ancestor(copied_nodes: Column, ancestor: Column) -> Column:
        def update_child(digest: Column, index: Column) -> Column:
            return when(
                index == ancestor["place"], _path_root_digest(copied_nodes, leaf)
            ).otherwise(digest)

        def build_node(children: Column) -> Column:
            return struct(
                _hash_digests(children).alias("digest"), children.alias("children")
            )

        return array_append(
            copied_nodes,
            bind(transform(ancestor["children"], update_child), build_node),
        )

    return aggregate(path, array().cast(NODES_SCHEMA), copy_ancestor)


def _path_root_digest(copied_nodes: Column, leaf: Column) -> Column:
    return coalesce(try_element_at(copied_nodes, lit(-1))["digest"], leaf)


def _get_manifest_leaves(manifest: DataFrame) -> DataFrame:
    """Return each ``leaf`` with its block ``address``, its ``slot`` and its id as the non-null join key ``doc``."""
    leaves = arrays_zip(col("doc_ids").alias("doc_id"), col("levels")[0].alias("leaf"))
    exploded = manifest.select(
        _block_address().alias("address"), posexplode(leaves).alias("slot", "held")
    )
    return exploded.select(
        "address",
        "slot",
        coalesce("held.doc_id", lit(MAX_DOC_ID)).alias("doc"),
        "held.leaf",
    )


def _get_document_leaves(docs: DataFrame) -> DataFrame:
    leaves = docs.select(doc_id(), leaf_digest().alias("leaf")).distinct()
    return leaves.withColumn("doc", coalesce("doc_id", lit(MAX_DOC_ID)))


def _block_address() -> Column:
    return struct("source", "block")


def _block_root() -> Column:
    return element_at("levels", -1)[0]


def _group_children(level: Column) -> Column:
    """Split a level into groups of up to ``fanout`` children, one per parent node."""
    fanout = col("fanout")
    return transform(
        sequence(lit(1), size(level), fanout),
        lambda start: F.slice(level, start, fanout),
    )


def _hash_digests(digests: Column) -> Column:
    return sha2(array_join(digests, ""), 256)
