"""Pairwise distances, dendrograms and heatmap ordering for top-N lists of any length.

`distances` and `clustering` compute the same measures but pivot lists into columns, which limits
their length. Here the lists stay as rows. Rows are partitioned into blocks, and each block pair is
compared in a bounded-size task that emits only the pairs within the radius. The worst case is an
all-pairs comparison, because missing cells prevent pruning blocks with the triangle inequality.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, expr

from starsift.functions.metrics import TIE_DECIMALS
from starsift.kernels import radius as kernel
from starsift.operators import trees
from starsift.operators.entities import aggregate_by_entity, split_entities
from starsift.operators.linkage import CLUSTERS_PER_GROUP, complete_linkage
from starsift.plans.concurrency import run_concurrently
from starsift.plans.joins import lookup_users_and_movies
from starsift.plans.ordering import with_global_row_number
from starsift.plans.scratch import materialize
from starsift.plans.tiles import group_by_block_pairs

ROWS_PER_BLOCK = 512
CELLS_PER_BLOCK = 2**22

_MIN_BLOCKS = 4


@dataclass(frozen=True)
class CellMatrix:
    """A materialized sparse matrix: per `id`, 0-based indices (`columns`) and values (`cells`)."""

    rows: DataFrame
    n_columns: int

    @classmethod
    def of(cls, ids: DataFrame, cells: DataFrame, n_columns: int) -> CellMatrix:
        """Build a matrix from (`id`, `column`, `cell`) rows. Ids without cells get an empty row."""
        entries = expr(
            "collect_list(if(cell IS NULL, NULL, struct(column, cell))) AS filled"
        )
        rows = (
            cells.unionByName(ids, allowMissingColumns=True).groupBy("id").agg(entries)
        )
        sparse_rows = rows.selectExpr(
            "id", "filled.column AS columns", "filled.cell AS cells"
        )
        return cls(materialize(sparse_rows), n_columns)

    def pairs_within(self, radius: float = math.inf, min_shared: int = 1) -> DataFrame:
        """Return pairs `a` < `b` with at least `min_shared` shared cells and `distance` <= `radius`.

        The number of shared cells is known up front and bounds the allowed sum of squared
        differences. The sum is accumulated in column batches, pruning pairs that exceed the bound.
        """
        if not radius >= 0:
            raise ValueError(f"the radius cannot be {radius}")
        search = kernel.RadiusSearch(self.n_columns, radius, min_shared, TIE_DECIMALS)

        def find_pairs(tile: pa.Table) -> pa.Table:
            return kernel.find_pairs_within_radius(search, tile)

        block_size = max(
            1, min(ROWS_PER_BLOCK, CELLS_PER_BLOCK // max(1, self.n_columns))
        )
        n_blocks = max(_MIN_BLOCKS, math.ceil(self.rows.count() / block_size))
        return group_by_block_pairs(self.rows, "id", n_blocks).applyInArrow(
            find_pairs, kernel.PAIRS_SCHEMA
        )

    def merge_tree(self, group_size: int = CLUSTERS_PER_GROUP) -> DataFrame:
        """Cluster the rows with complete linkage and return the merges."""
        return complete_linkage(self.rows.select("id"), self.pairs_within(), group_size)

    def distance_matrix(self) -> CellMatrix:
        """Return the pairwise distance matrix of the rows, with a zero diagonal."""
        positions = with_global_row_number(self.rows.select("id"), ["id"], "place")
        column_indices = positions.selectExpr("id AS other", "int(place - 1) AS column")
        symmetric_pairs = self.pairs_within().selectExpr(
            "stack(2, a, b, b, a) AS (id, other)", "distance"
        )
        distances = symmetric_pairs.union(positions.selectExpr("id", "id", "0D")).join(
            column_indices, "other"
        )
        cells = distances.selectExpr("id", "column", "distance AS cell")
        return CellMatrix.of(self.rows.select("id"), cells, positions.count())

    def heatmap_order(self, group_size: int = CLUSTERS_PER_GROUP) -> DataFrame:
        """Return each `id` with its mean distance (`row_mean`) and leaf position (`leaf_no`).

        The rows of the distance matrix are clustered so that similar rows are adjacent. At each
        merge, the subtree with the smaller sum of means comes first.
        """
        distances = self.distance_matrix()
        mean_expr = "aggregate(array_sort(cells), 0D, (total, cell) -> total + cell) / size(cells)"
        row_means = materialize(
            distances.rows.selectExpr("id", f"{mean_expr} AS row_mean")
        )
        leaf_order = trees.order_leaves_by_weight(
            row_means, distances.merge_tree(group_size), "row_mean"
        )
        return leaf_order.select("id", "row_mean", "leaf_no")


def top_user_matrix(ratings: DataFrame, n_users: int, n_movies: int) -> CellMatrix:
    """Build the mean rating matrix of the most active users and the most rated movies.

    Ties are broken by the smaller id. Columns are ordered by descending rating count, which puts
    most shared cells first and lets distant pairs be pruned early.
    """
    users, movies = split_entities(aggregate_by_entity(ratings, expr("count(*) AS n")))
    users, movies = run_concurrently(
        ratings.sparkSession,
        lambda: _top_ids_by_count(users, "user_id", n_users).drop("place"),
        lambda: _top_ids_by_count(movies, "movie_id", n_movies),
    )
    cells = (
        lookup_users_and_movies(ratings, users, movies, how="inner")
        .groupBy(col("user_id").alias("id"), expr("int(place - 1) AS column"))
        .agg(avg("rating").alias("cell"))
    )
    return CellMatrix.of(users.selectExpr("user_id AS id"), cells, movies.count())


def _top_ids_by_count(counts: DataFrame, key: str, length: int) -> DataFrame:
    ranked = with_global_row_number(counts, [desc("n"), key], "place")
    return materialize(ranked.filter(col("place") <= length).select(key, "place"))
