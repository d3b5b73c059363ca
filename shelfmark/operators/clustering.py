"""Train IVF (inverted file) index lists whose count scales with the corpus.

With one list per few dozen vectors, flat k-means is quadratic in the corpus size, and Spark ML's
implementation must hold all centroids in one place. Instead, distinct vectors are partitioned top-down
into cells of similar vectors, recursively splitting any cell too large for one task. Each leaf cell then
trains its share of the lists. The cell hierarchy is kept as the tree that routes queries to lists.

Every split uses all points in its cell: tasks reduce their partitions to a few partial sums, which are
merged by further clustering. Duplicate vectors, however many, are treated as a single weighted point.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)

from shelfmark.functions.kmeans import spherical_kmeans
from shelfmark.functions.matrices import (
    group_indices_by_value,
    row_norms,
    iter_slices,
    to_unit_vectors,
    to_vectors,
)
from shelfmark.functions.vectors import NORM_EPSILON, DEFAULT_DIMENSION
from shelfmark.operators.routing import NODE_SCHEMA, ROOT_ID, CentroidTree, TreeLevel
from shelfmark.session import (
    NARROW_ROW_BYTES,
    SizeLimits,
    broadcast_within_limit,
    checkpoint,
    checkpoint_with_metrics,
    spread,
)

# Cell sizes are skewed, so the target size is the task capacity divided by this factor.
CELL_HEADROOM = 4

# Maximum number of child cells per split.
MAX_FANOUT = 64

# Minimum number of partitions per cell, and the fan-in when merging their partial sums.
PARTS_PER_MERGE = 8

# Number of partial sums each partition produces per child cell.
SUMS_PER_CELL = 16

# A cell has ``size`` points and owns ``n_lists`` list ids starting at ``first_list``. ``fanout`` is the
# number of children to split it into, or null for a leaf cell.
CELL_COLUMNS = ("cell", "size", "first_list", "n_lists")
POINT_COLUMNS = ("point", "embedding", "weight")
PARTIAL_SUMS_SCHEMA = "cell bigint, first_list bigint, fanout bigint, part bigint, point bigint, embedding array<float>, weight double"


@dataclass(frozen=True)
class IvfLists:
    """Trained IVF lists. ``members`` maps each distinct vector's hash (``point``) to its ``list_id``."""

    tree: CentroidTree
    members: DataFrame
    n_vectors: int

    @property
    def n_lists(self) -> int:
        return self.tree.lists.size

    @property
    def centres(self) -> DataFrame:
        return self.tree.lists.nodes.select("list_id", "centre", "n_vectors")

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add ``list_id`` to the rows the lists were trained on."""
        return (
            vectors.withColumn("point", _vector_hash())
            .join(self.members, "point")
            .drop("point")
        )


def train_ivf_lists(
    vectors: DataFrame, vectors_per_list: int, width: int = DEFAULT_DIMENSION
) -> IvfLists:
    """Cluster valid ``embedding`` vectors into ``max(1, n // vectors_per_list)`` lists, or none for empty input."""
    if vectors_per_list < 1:
        raise ValueError("vectors_per_list must be at least 1.")
    points, n_points, n_vectors = _deduplicate_with_weights(vectors)
    n_lists = max(1, n_vectors // vectors_per_list) if n_vectors else 0

    spark = vectors.sparkSession
    capacity = max(
        SizeLimits.of(spark).task_vectors, 2 * CELL_HEADROOM * vectors_per_list
    )
    root = spark.sql(
        f"VALUES ({ROOT_ID}L, {n_points}L, 0L, {min(n_lists, n_points)}L)"
    ).toDF(*CELL_COLUMNS)
    root_points = points.withColumn("cell", lit(ROOT_ID).cast("bigint"))
    cells = _CellPartitioning(
        root_points,
        root.withColumn("fanout", _fanout(capacity)),
        n_cells=1,
        largest_unsplit=n_points,
    )
    while cells.largest_unsplit is not None:
        cells = cells.split(n_points, capacity)

    trained_lists, members = _run_kmeans_per_cell(
        cells.planned(cells.points, *cells.set_aside), n_points, capacity
    )
    tree = CentroidTree(
        [*cells.levels, _pad_with_empty_lists(trained_lists, n_lists, width)]
    )
    return IvfLists(
        tree, broadcast_within_limit(members, n_points * NARROW_ROW_BYTES), n_vectors
    )


@dataclass(frozen=True)
class _CellPartitioning:
    """Partitioning state: per-cell metadata (``plan``), centroid tree ``levels`` and each point's ``cell``.

    ``points`` holds the points assigned by the latest split. ``set_aside`` holds those in earlier leaf cells.
    """

    points: DataFrame
    plan: DataFrame
    n_cells: int
    largest_unsplit: int | None
    levels: tuple[TreeLevel, ...] = ()
    set_aside: tuple[DataFrame, ...] = ()

    def planned(self, *points: DataFrame) -> DataFrame:
        plan = broadcast_within_limit(self.plan, self.n_cells * NARROW_ROW_BYTES)
        return reduce(DataFrame.unionByName, points).join(plan, "cell")

    def split(self, n_points: int, capacity: int) -> _CellPartitioning:
        """Add one tree level. A leaf cell is carried forward as a single child so all lists have the same depth.

        That child uses the cell's first list id as its id on this and all later levels, so its points
        don't need to be rerouted or rewritten.
        """
        planned_points = self.planned(self.points)
        is_leaf = isnull("fanout")
        nodes = _fit_child_centroids(
            planned_points.filter(~is_leaf), n_points, self.largest_unsplit, capacity
        )
        if self.levels:
            leaf_cells = self.plan.filter(is_leaf).join(
                self.levels[-1].nodes, col("cell") == col("list_id")
            )
            nodes = nodes.union(
                leaf_cells.select("first_list", "cell", "centre", "n_vectors")
            )
        nodes, node_metrics = checkpoint_with_metrics(nodes, n_cells=count("*"))

        assigned = TreeLevel(nodes, node_metrics["n_cells"]).attach_nearest(
            planned_points.filter(~is_leaf), "point", 1, array("cell")
        )
        points = checkpoint(
            assigned.selectExpr(
                *POINT_COLUMNS, "cell AS parent", "nearest[0].id AS cell"
            )
        )
        plan = _build_child_cells(points, self.plan, capacity)
        leaf_points = self.set_aside
        if self.levels:
            plan = plan.unionByName(
                leaf_cells.withColumn("cell", col("first_list")).select(plan.columns)
            )
            leaf_points += (
                planned_points.filter(is_leaf).selectExpr(
                    *POINT_COLUMNS, "first_list AS cell"
                ),
            )
        plan, plan_metrics = checkpoint_with_metrics(
            plan, largest=F.max(when(~is_leaf, col("size")))
        )
        nonempty_nodes = nodes.drop("n_vectors").join(
            plan.selectExpr("cell AS list_id", "n_vectors"), "list_id"
        )
        n_cells = node_metrics["n_cells"]
        levels = (*self.levels, TreeLevel(nonempty_nodes, node_metrics["n_cells"]))
        return _CellPartitioning(
            points.drop("parent"),
            plan.drop("n_vectors"),
            n_cells,
            plan_metrics["largest"],
            levels,
            leaf_points,
        )


def _deduplicate_with_weights(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the distinct vectors with their row counts as ``weight``, the distinct count and the total count.

    Duplicates are detected by shuffling only the hashes, then dropped with a broadcast join. The vectors
    themselves are shuffled only if the set of duplicated hashes is too large to broadcast.
    """
    hashed = vectors.select(
        _vector_hash().alias("point"),
        "embedding",
        monotonically_increasing_id().alias("row"),
    )
    df, input_metrics = checkpoint_with_metrics(hashed, n_vectors=count("*"))
    hash_counts = df.groupBy("point").agg(
        F.min("row").alias("first_row"), count("*").alias("n_rows")
    )
    duplicates, duplicate_metrics = checkpoint_with_metrics(
        hash_counts.filter("n_rows > 1"), n_copied=count("*"), n_rows=F.sum("n_rows")
    )
    n_vectors = input_metrics["n_vectors"] or 0
    n_duplicated = duplicate_metrics["n_copied"] or 0

    if (
        n_duplicated * NARROW_ROW_BYTES
        <= SizeLimits.of(vectors.sparkSession).broadcast_bytes
    ):
        deduplicated = df.join(broadcast(duplicates), "point", "left").filter(
            "first_row IS NULL OR first_row = row"
        )
        points = deduplicated.selectExpr(
            "point", "embedding", "coalesce(n_rows, 1L) AS weight"
        )
    else:
        aggregations = first("embedding").alias("embedding"), count("*").alias("weight")
        points = checkpoint(df.groupBy("point").agg(*aggregations))
    return (
        points,
        n_vectors - (duplicate_metrics["n_rows"] or 0) + n_duplicated,
        n_vectors,
    )


def _vector_hash() -> Column:
    """Hash ``embedding`` for deduplication. A collision only puts two different vectors in the same list."""
    return xxhash64("embedding")


def _fanout(capacity: int) -> Column:
    fanout_limit = min(MAX_FANOUT, capacity // PARTS_PER_MERGE)
    target_fanout = least(
        ceil(col("size") * CELL_HEADROOM / capacity), lit(fanout_limit)
    )
    return least(greatest(target_fanout, lit(2)), "n_lists")


def _fit_child_centroids(
    points: DataFrame, n_points: int, largest: int, capacity: int
) -> DataFrame:
    """Fit ``fanout`` child centroids per cell, with ids starting at its ``first_list`` to keep them unique across cells."""

    def aggregate_partition(partition: pa.Table) -> pa.Table:
        n_sums = min(
            SUMS_PER_CELL * partition["fanout"][0].as_py(),
            max(2, capacity // PARTS_PER_MERGE),
        )
        centroids, weights = _compute_partial_sums(partition, n_sums)
        metadata = (
            partition.select(["cell", "first_list", "fanout", "part", "point"])
            .sort_by("point")
            .slice(0, len(centroids))
        )
        return metadata.append_column("embedding", to_vectors(centroids)).append_column(
            "weight", pa.array(weights)
        )

    def merge_partial_sums(sums: pa.Table) -> pa.Table:
        centroids, _ = _compute_partial_sums(sums, sums["fanout"][0].as_py())
        return pa.table(
            {
                "list_id": sums["first_list"][0].as_py() + np.arange(len(centroids)),
                "parent_id": sums["cell"][: len(centroids)],
                "centre": to_vectors(centroids),
                "n_vectors": pa.nulls(len(centroids), pa.int64()),
            }
        )

    n_partitions = greatest(ceil(col("size") / capacity), lit(PARTS_PER_MERGE))
    sums = spread(
        points.withColumn("part", pmod("point", n_partitions)), n_points, "cell", "part"
    )
    points_per_partition = capacity
    while points_per_partition < max(largest, capacity * PARTS_PER_MERGE):
        sums = sums.groupBy("cell", "part").applyInArrow(
            aggregate_partition, PARTIAL_SUMS_SCHEMA
        )
        sums, points_per_partition = (
            sums.withColumn("part", expr(f"part div {PARTS_PER_MERGE}")),
            points_per_partition * PARTS_PER_MERGE,
        )
    return sums.groupBy("cell").applyInArrow(merge_partial_sums, NODE_SCHEMA)


def _compute_partial_sums(points: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster weighted points and return each cluster's vector sum as a direction and a magnitude."""
    point_order = pc.sort_indices(points["point"]).to_numpy().astype(np.int64)
    vectors = points["embedding"]
    weights = points["weight"].to_numpy()[point_order]
    k = min(k, len(points))
    centroids, labels = spherical_kmeans(
        _to_float32_unit_vectors(vectors, point_order), weights, k
    )
    sums = np.zeros(centroids.shape)
    for batch in iter_slices(len(points)):
        for label, weighted_vector in zip(
            labels[batch],
            _take_unit_vectors(vectors, point_order[batch]) * weights[batch, None],
        ):
            sums[label] += weighted_vector
    return centroids, np.maximum(row_norms(sums), NORM_EPSILON)


def _to_float32_unit_vectors(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Return float32 unit vectors in the given order, holding only one batch at a time in float64."""
    unit_vectors = np.empty(
        (len(vectors), to_unit_vectors(vectors[:1]).shape[1]), np.float32
    )
    for batch in iter_slices(len(vectors)):
        unit_vectors[batch] = _take_unit_vectors(vectors, order[batch])
    return unit_vectors


def _take_unit_vectors(vectors: pa.ChunkedArray, indices: np.ndarray) -> np.ndarray:
    """Apply ``to_unit_vectors`` to the given rows per chunk, since Arrow copies a whole column to sort or take from it."""
    offsets = np.cumsum([0, *map(len, vectors.chunks)])
    positions_by_chunk = group_indices_by_value(
        np.searchsorted(offsets, indices, "right") - 1
    )
    matrices = [
        to_unit_vectors(vectors.chunk(i).take(indices[positions] - offsets[i]))
        for i, positions in positions_by_chunk.items()
    ]
    return np.concatenate(matrices)[
        np.argsort(np.concatenate(list(positions_by_chunk.values())))
    ]


def _build_child_cells(
    points: DataFrame, parents: DataFrame, capacity: int
) -> DataFrame:
    """Build the non-empty child cells. Each gets one of its parent's lists plus a size-weighted share of the rest."""
    sizes = points.groupBy("parent", "cell").agg(
        count("*").alias("size"), F.sum("weight").alias("n_vectors")
    )
    parent_window = Window.partitionBy("parent")
    extra_points = col("size") - 1
    ordered_window = parent_window.orderBy("cell")
    children = sizes.join(
        parents.selectExpr("cell AS parent", "first_list", "n_lists"), "parent"
    ).withColumns(
        {
            "n_children": count("*").over(parent_window),
            "n_spare": F.sum(extra_points).over(parent_window),
            "place": row_number().over(ordered_window) - 1,
            "through": F.sum(extra_points).over(ordered_window),
        }
    )

    def allocate_extra_lists(count_expr: str) -> Column:
        return expr(
            f"cast({count_expr} AS decimal(19)) * (n_lists - n_children) div greatest(n_spare, 1)"
        )

    offset = allocate_extra_lists("through - size + 1")
    list_range = {
        "first_list": col("first_list") + col("place") + offset,
        "n_lists": 1 + allocate_extra_lists("through") - offset,
    }
    # A single child means clustering could not separate the points, so another split would make no progress.
    needs_split = (
        (col("size") > capacity) & (col("n_children") > 1) & (col("n_lists") > 1)
    )
    fanout = when(needs_split, _fanout(capacity)).alias("fanout")
    return children.withColumns(list_range).select(*CELL_COLUMNS, "n_vectors", fanout)


def _run_kmeans_per_cell(
    points: DataFrame, n_points: int, capacity: int
) -> tuple[TreeLevel, DataFrame]:
    """Run k-means in each cell and return the lists and the ``point`` to ``list_id`` mapping.

    A cell can only exceed capacity here if its points are indistinguishable, so it can be partitioned arbitrarily.
    """

    def fit_partition(partition: pa.Table) -> pa.Table:
        point_order = pc.sort_indices(partition["point"]).to_numpy().astype(np.int64)
        plan = (
            partition.select(["cell", "part", "n_parts", "first_list", "n_lists"])
            .slice(0, 1)
            .to_pylist()[0]
        )
        list_ids = plan["first_list"] + np.arange(
            plan["n_lists"] * plan["part"] // plan["n_parts"],
            plan["n_lists"] * (plan["part"] + 1) // plan["n_parts"],
        )
        k = min(len(list_ids), len(partition))
        weights = partition["weight"].to_numpy()[point_order]
        centroids, labels = spherical_kmeans(
            _to_float32_unit_vectors(partition["embedding"], point_order), weights, k
        )
        label_order = np.argsort(labels, kind="stable")
        offsets = np.searchsorted(labels[label_order], np.arange(k + 1)).astype(
            np.int32
        )
        return pa.table(
            {
                "list_id": list_ids[:k],
                "parent_id": np.full(k, plan["cell"], np.int64),
                "centre": to_vectors(centroids),
                "n_vectors": np.bincount(labels, weights, k).astype(np.int64),
                "points": pa.ListArray.from_arrays(
                    offsets, partition["point"].to_numpy()[point_order[label_order]]
                ),
            }
        )

    partitioned = points.withColumn(
        "n_parts", least(ceil(col("size") / capacity), "n_lists")
    )
    partitioned = spread(
        partitioned.withColumn("part", pmod("point", "n_parts")),
        n_points,
        "cell",
        "part",
    )
    trained_lists = partitioned.groupBy("cell", "part").applyInArrow(
        fit_partition, f"{NODE_SCHEMA}, points array<bigint>"
    )
    lists, metrics = checkpoint_with_metrics(trained_lists, n_lists=count("*"))
    return TreeLevel(lists.drop("points"), metrics["n_lists"]), lists.select(
        explode("points").alias("point"), "list_id"
    )


def _pad_with_empty_lists(
    trained_lists: TreeLevel, n_lists: int, width: int
) -> TreeLevel:
    """Pad to ``n_lists`` when there are too few distinct vectors, using empty lists with centroids on the first axis."""
    if trained_lists.size == n_lists:
        return trained_lists
    all_ids = trained_lists.nodes.sparkSession.range(n_lists).toDF("list_id")
    empty_lists = all_ids.join(
        trained_lists.nodes.select("list_id"), "list_id", "left_anti"
    ).selectExpr(
        "list_id",
        f"{ROOT_ID}L AS parent_id",
        f"array_prepend(array_repeat(0F, {width - 1}), 1F) AS centre",
        "0L AS n_vectors",
    )
    return TreeLevel(trained_lists.nodes.unionByName(empty_lists), n_lists)
