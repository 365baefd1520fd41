"""Exact nearest neighbours by Euclidean distance, without a cross join.

Rows are partitioned into cells around pivots (Lu et al., VLDB 2012), and each query row is
replicated to its candidate cells. A task compares one bounded block of queries with one bounded
block of a cell and returns only the top k per query, so large cells are split and the full set of
pairs is never materialised. On unclustered data few cells can be pruned and the cost is quadratic
in the row count; use :mod:`riskloom.operators.neighbour_graph` in that case.

The input has a unique ``row_id`` and an array ``features`` of finite doubles. The result has
``row_id``, ``neighbour_no`` (1-based, by ascending distance), ``neighbour_id`` and ``distance``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, arrow_udf

from riskloom.functions import vectors
from riskloom.functions.expressions import add_columns, array, double
from riskloom.functions.randomness import DEFAULT_SEED, seeded_choice, seeded_uniform
from riskloom.runtime import materialize, get_parallelism
from riskloom.settings import NEIGHBOUR_BLOCK_ROWS

NUM_NEIGHBOURS = 5

# Caps the size of the pivot broadcast. Above this limit, cells grow and span more blocks.
_MAX_CELLS = 16_384
_SAMPLE_PER_PIVOT = 100
_PIVOT_ITERATIONS = 4
_CELL_LIST_TYPE = pa.list_(pa.int64())


def nearest_neighbours(
    points: DataFrame, count: int = NUM_NEIGHBOURS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each row's exact ``count`` nearest neighbours, excluding the row itself.

    Searching the row's own cell gives an upper bound on the distance to its k-th neighbour. A
    second pass searches only the other cells within that radius. Ties are broken by lowest id.
    """
    index = _CellIndex(points, count, seed)
    probed_df = index.probe(index.points)
    pairs = index.search(probed_df)
    if len(index) > 1:
        pairs = materialize(top_k_neighbours(pairs, count).drop("neighbour_no"))
        radius_df = pairs.groupBy("row_id").agg(F.max("distance").alias("radius"))
        pairs = pairs.unionByName(
            index.search(index.widen(probed_df.join(radius_df, "row_id")))
        )
    return top_k_neighbours(pairs, count)


def top_k_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` nearest pairs for each row and rank them as ``neighbour_no``."""
    rank_expr = (
        "row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id)"
    )
    ranked_df = pairs.selectExpr(
        "row_id", f"{rank_expr} AS neighbour_no", "* EXCEPT (row_id)"
    )
    return ranked_df.where(f"neighbour_no <= {count}")


class _CellIndex:
    """Spatial index that assigns each point to the cell of its nearest pivot."""

    def __init__(self, points: DataFrame, count: int, seed: int) -> None:
        spark = points.sparkSession
        self._count = count
        self._block_rows = NEIGHBOUR_BLOCK_ROWS.of(spark)
        self.points = materialize(
            points.selectExpr("bigint(row_id) AS row_id", "features")
        )
        self.total = self.points.count()

        # Among rows with duplicate features, only the lowest count + 1 ids can be neighbours.
        dup_rank = "row_number() OVER (PARTITION BY features ORDER BY row_id)"
        candidates = add_columns(self.points, {"_copy": dup_rank}).where(
            f"_copy <= {count + 1}"
        )

        num_cells = min(math.ceil(self.total / self._block_rows), _MAX_CELLS)
        # Overstate the cell sizes until members are assigned, so probe() returns one cell per row.
        self._sizes = np.array([self.total])
        if num_cells > 1:
            pivots = _choose_pivots(self.points, self.total, num_cells, seed)
            self._pivots = spark.sparkContext.broadcast(pivots)
            self._sizes = np.full(len(pivots), self.total)
        self._members = self.probe(candidates).selectExpr(
            "row_id", "features", "cells[0] cell"
        )
        self._sizes = self._cell_sizes(self._members)

    def __len__(self) -> int:
        return len(self._sizes)

    def probe(self, df: DataFrame) -> DataFrame:
        """List each row's nearest ``cells``, taking enough to supply ``count`` neighbours."""
        if len(self) == 1:
            return df.selectExpr("row_id", "features", "array(0L) AS cells")
        pivots = self._pivots
        sizes = self._sizes
        min_members = self._count + 1

        @arrow_udf("array<bigint>")
        def find_cells(features: pa.Array) -> pa.Array:
            matrix = vectors.to_matrix(features)
            cells = vectors.nearest_cells(matrix, pivots.value, sizes, min_members)
            return pa.array(cells, _CELL_LIST_TYPE)

        return materialize(
            df.select("row_id", "features", find_cells("features").alias("cells"))
        )

    def widen(self, df: DataFrame) -> DataFrame:
        """Replace ``cells`` with the unsearched cells within each row's ``radius``."""
        pivots = self._pivots

        @arrow_udf("array<bigint>")
        def find_reachable_cells(features: pa.Array, radius: pa.Array) -> pa.Array:
            matrix = vectors.to_matrix(features)
            cells = vectors.reachable_cells(matrix, pivots.value, radius.to_numpy())
            return pa.array(cells, _CELL_LIST_TYPE)

        unsearched_cells = array_except(
            find_reachable_cells("features", "radius"), "cells"
        )
        return materialize(
            df.select("row_id", "features", unsearched_cells.alias("cells"))
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours from every block of its listed cells."""
        query_cells = queries.selectExpr("row_id", "features", "explode(cells) AS cell")
        block_counts = {
            "seeker": self._cell_sizes(query_cells) // self._block_rows + 1,
            "member": self._sizes // self._block_rows + 1,
        }
        count = self._count

        def search_block(query_block: pa.Table, member_block: pa.Table) -> pa.Table:
            if query_block.num_rows and member_block.num_rows:
                return vectors.nearest_in_block(query_block, member_block, count)
            return pa.table({})

        return (
            _group_block_pairs(query_cells, block_counts, "seeker", "member")
            .cogroup(
                _group_block_pairs(self._members, block_counts, "member", "seeker")
            )
            .applyInArrow(
                search_block, "row_id BIGINT, neighbour_id BIGINT, distance DOUBLE"
            )
        )

    def _cell_sizes(self, df: DataFrame) -> np.ndarray:
        if self.total <= self._block_rows:
            return np.array([self.total])
        sizes = dict(df.groupBy("cell").count().collect())
        return np.array([sizes.get(cell, 0) for cell in range(len(self))])


def _choose_pivots(
    points: DataFrame, total_rows: int, count: int, seed: int
) -> np.ndarray:
    """Fit up to ``count`` k-means centres on a sample, giving roughly balanced cells."""
    fraction = double(count * _SAMPLE_PER_PIVOT / total_rows)
    sample_df = points.where(f"{seeded_uniform(seed, 'pivot', 'row_id')} < {fraction}")
    num_tasks = min(count, get_parallelism(points.sparkSession))
    sorted_df = sample_df.repartition(num_tasks, "row_id").sortWithinPartitions(
        "row_id"
    )
    kmeans = KMeans(k=count, initMode="random", maxIter=_PIVOT_ITERATIONS, seed=seed)
    model = kmeans.fit(sorted_df.select(array_to_vector("features").alias("features")))
    return np.unique(model.clusterCenters(), axis=0)


def _group_block_pairs(
    df: DataFrame,
    block_counts: Mapping[str, np.ndarray],
    this_side: str,
    other_side: str,
) -> GroupedData:
    """Assign each row to a block, replicate it per block of the other side, and group by pair.

    ``block_counts`` maps each side to its number of blocks per cell.
    """
    num_blocks = {
        side: f"get({array(map(str, counts))}, int(cell))"
        for side, counts in block_counts.items()
    }
    replicated_df = add_columns(
        df,
        {
            f"{this_side}_block": seeded_choice(
                num_blocks[this_side], DEFAULT_SEED, "block", "row_id"
            )
        },
        {f"{other_side}_block": f"explode(sequence(0L, {num_blocks[other_side]} - 1))"},
    )
    # Blocks are small but CPU-intensive, so Spark must not coalesce partitions based on size.
    num_tasks = min(
        int(block_counts["seeker"] @ block_counts["member"]),
        4 * get_parallelism(df.sparkSession),
    )
    # Prefix each side's columns, since Spark confuses columns shared by both sides of a cogroup.
    keys = [f"{this_side}_{key}" for key in ("cell", "seeker_block", "member_block")]
    prefixed_df = replicated_df.toDF(
        *(f"{this_side}_{name}" for name in replicated_df.columns)
    )
    return prefixed_df.repartition(num_tasks, *keys).groupBy(*keys)
