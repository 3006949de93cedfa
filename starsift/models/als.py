"""Train matrix factorization models with alternating least squares (Zhou et al., 2008).

Spark ML's ALS doesn't suit this data: it requires 32-bit ids, has no weights for aggregating
duplicate ratings, and solves each id from all of its ratings in one task, so a shared account or a
very popular movie would cause severe skew.

Here duplicate ratings are aggregated into weighted cells. Users and movies are each hashed into
blocks, which are assigned round-robin to partitions (the `lane` column), one per task. The cells
are partitioned once and never reshuffled. Each half-step shuffles messages between the user and
movie partitions:

- A regular id's cells are in its own block, whose partition receives only the vectors they need.
- A heavy (skewed) id's cells are in the blocks of the opposite side's ids, whose partitions send
  partial sums to the heavy id's partition.

A partition receives each vector once for all its blocks and pre-aggregates their partial sums.
More ratings therefore make partitions larger but add little shuffle volume.

As a result, no id's work is concentrated in one task, nothing is broadcast or collected between
iterations, and any number of fits, such as all folds and penalties of a search, reuse the
partitioned cells. Fits run concurrently in small groups, so the block count depends only on the
ratings and message volume stays low.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.hashing import hash_bucket_sql
from starsift.functions.literals import double, format_in_list
from starsift.kernels import factor_blocks
from starsift.kernels.factor_blocks import INBOX_BLOCK_ID, SIDES, HalfStep
from starsift.models.curves import training_curve
from starsift.models.factors import FactorModel, FactorModels, FactorSettings, FitSpec
from starsift.operators.entities import aggregate_by_entity, split_entities
from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import cached_by_block, materialize, release, supersede
from starsift.plans.sessions import (
    TRAINING_LOOP,
    UNLIMITED_ARROW_BATCH_BYTES,
    rebind_to_session,
    clone_session,
)
from starsift.plans.sizing import core_count, choose_task_count

DEFAULT_SETTINGS = FactorSettings()

# The (min, max) ratings that a task holds at once, and the number of fits that share one pass.
RATINGS_PER_BLOCK = (150_000, 1_000_000)
FITS_PER_GROUP = 10
# An id is heavy with more ratings than this per block: partial sums then cost less than vectors.
HEAVY_RATINGS_PER_BLOCK = 32
# Per-partition limits on blocks and on the partial sums (one per id and fit) that they share.
BLOCKS_PER_PARTITION = 32
SUMS_PER_PARTITION = 500_000

_MIN_BLOCKS = 4
_VECTORS_PER_SUM = 7
_MIN_FITS_PER_GROUP = 4
_MAX_CONCURRENT_GROUPS = 5
_SKEW_SHARE = 1 / 8
_HALF_STEPS_PER_CHECKPOINT = 11
_INIT_NOISE = 0.3


class PartitionPlan(NamedTuple):
    """Block and partition counts for training.

    Block `b` belongs to partition `b % n_lanes`, and all partitions have the same number of blocks.
    """

    n_blocks: int
    n_lanes: int
    fits_per_group: int

    @classmethod
    def to_hold(
        cls, n_ratings: int, n_shared_ids: int, cores: int, n_fits: int = 1
    ) -> PartitionPlan:
        """Size a plan for the given ratings, cores and fits.

        Blocks share partitions if a task can hold partial sums for the `n_shared_ids` of the
        smaller side. Every partition adds to each fit's message volume, so multiple fits saturate
        the cores by running concurrently on as few partitions as possible.
        """
        n_blocks = max(
            _MIN_BLOCKS, choose_task_count(n_ratings, cores, *RATINGS_PER_BLOCK)
        )
        concurrency = min(n_fits, _MAX_CONCURRENT_GROUPS)
        fit_capacity = SUMS_PER_PARTITION // max(1, n_shared_ids)
        slots = math.ceil(max(_MIN_BLOCKS, cores) / concurrency)
        if n_blocks <= max(_MIN_BLOCKS, slots) or not fit_capacity:
            return cls(n_blocks, n_blocks, FITS_PER_GROUP)
        n_waves = math.ceil(n_blocks / (slots * BLOCKS_PER_PARTITION))
        n_partitions = slots * n_waves
        concurrency = math.ceil(concurrency / n_waves)
        n_groups = concurrency * math.ceil(
            n_fits / (concurrency * min(FITS_PER_GROUP, fit_capacity))
        )
        return cls(
            n_partitions * math.ceil(n_blocks / n_partitions),
            n_partitions,
            math.ceil(n_fits / n_groups),
        )


def fit_factors(
    ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Learn a factor vector for every user and movie in `ratings`."""
    return fit_many(union_as_parts(ratings), settings, [FitSpec(settings.penalties)])[0]


def fit_many(
    tagged_ratings: DataFrame, settings: FactorSettings, fits: Sequence[FitSpec]
) -> FactorModels:
    """Train one model per `FitSpec` on ratings tagged with a `part` number, sharing data passes."""
    tables = _train(tagged_ratings, settings, fits, first_kept=settings.iterations)
    return FactorModels(settings, fits, *(table.drop("iteration") for table in tables))


def union_as_parts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union ratings DataFrames, tagging each with its 0-based position as `part`."""
    columns = ("user_id", "movie_id", "rating")
    tagged_ratings = first.selectExpr(*columns, "0 AS part")
    for part, ratings in enumerate(others, start=1):
        tagged_ratings = tagged_ratings.unionByName(
            ratings.selectExpr(*columns, f"{part} AS part")
        )
    return tagged_ratings


def fit_with_curve(
    ratings: DataFrame, held_out: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> tuple[FactorModel, DataFrame]:
    """Fit one model and return it with the training and warm held-out errors per `iteration`."""
    fits = [FitSpec(settings.penalties)]
    users, movies = _train(union_as_parts(ratings), settings, fits, first_kept=1)
    final_factors = (
        table.where(f"iteration = {settings.iterations}") for table in (users, movies)
    )
    model = FactorModels(
        settings, fits, *(table.drop("iteration") for table in final_factors)
    )[0]
    return model, training_curve(
        union_as_parts(ratings, held_out), users, movies, settings
    )


def _train(
    tagged_ratings: DataFrame,
    settings: FactorSettings,
    fits: Sequence[FitSpec],
    first_kept: int,
) -> tuple[DataFrame, DataFrame]:
    """Materialize user and movie factors by `fit_no`, for each `iteration` from `first_kept` on.

    Even half-steps update movies, starting with their initial vectors; odd ones update users.
    """
    spark = tagged_ratings.sparkSession
    held_out_parts = sorted({fit.left_out for fit in fits})
    entities = materialize(_compute_initial_stats(tagged_ratings, held_out_parts))
    (n_blocks, n_partitions, fits_per_group), heavy_ids = _plan_blocks(
        entities, len(fits)
    )

    training_session = clone_session(spark, TRAINING_LOOP)
    packing_session = clone_session(spark, UNLIMITED_ARROW_BATCH_BYTES)
    lazy_blocks = rebind_to_session(
        packing_session,
        _build_rating_blocks(tagged_ratings, heavy_ids, n_blocks, n_partitions),
    )
    blocks, initial_factors = run_concurrently(
        spark,
        lambda: materialize(lazy_blocks, "zstd", reader=training_session),
        lambda: materialize(
            _init_movie_factors(entities, settings, n_partitions),
            reader=training_session,
        ),
    )

    def train_group(layout: DataFrame, fit_indices: Sequence[int]) -> list[DataFrame]:
        levels = ", ".join(
            f"levels[{held_out_parts.index(fits[i].left_out)}]" for i in fit_indices
        )
        messages = checkpoint = initial_factors.withColumn(
            "levels", expr(f"array({levels})")
        )
        snapshots = []
        last_step = 2 * settings.iterations + 1
        boundary_kernels = {0: factor_blocks.announce, last_step: factor_blocks.finish}
        for step in range(last_step + 1):
            if step and step % _HALF_STEPS_PER_CHECKPOINT == 0 and not snapshots:
                messages = checkpoint = supersede(checkpoint, messages)
            side = "user" if step % 2 else "movie"
            penalties = [
                (*fits[i].penalties.of(side), fits[i].left_out) for i in fit_indices
            ]
            half = HalfStep(
                step, settings.rank, n_partitions, penalties, step // 2 >= first_kept
            )
            kernel = boundary_kernels.get(step, factor_blocks.advance)
            messages = _exchange(
                layout.where(f"side = '{side}'"), messages, kernel, half
            )
            if half.keep_results and side == "user" and step < last_step:
                # Materialize this iteration's results to keep them out of every later shuffle.
                snapshots.append(materialize(messages, reader=spark))
                messages = rebind_to_session(training_session, snapshots[-1]).where(
                    "kind <> 'results'"
                )
        if snapshots:
            earlier_results = reduce(DataFrame.union, snapshots).where(
                "kind = 'results'"
            )
            unpack = partial(factor_blocks.unpack_results, len(fit_indices))
            messages = messages.union(
                earlier_results.mapInArrow(unpack, factor_blocks.RESULTS_SCHEMA)
            )
        tables = _store_results(messages, fit_indices)
        release(checkpoint, *snapshots)
        return [rebind_to_session(spark, table) for table in tables]

    group_slots = core_count(spark) // n_partitions
    groups = _group_fits(
        fits,
        choose_task_count(len(fits), group_slots, _MIN_FITS_PER_GROUP, fits_per_group),
    )
    with cached_by_block(
        _assign_partitions(blocks, n_partitions), "lane", n_partitions, "block"
    ) as layout:
        jobs = (partial(train_group, layout, fit_indices) for fit_indices in groups)
        users, movies = zip(
            *run_concurrently(spark, *jobs, at_once=_MAX_CONCURRENT_GROUPS), strict=True
        )
    release(entities, blocks, initial_factors)
    return reduce(DataFrame.union, users), reduce(DataFrame.union, movies)


def _group_fits(fits: Sequence[FitSpec], n_groups: int) -> list[list[int]]:
    """Split the fit indices into evenly sized groups.

    Fits that hold out the same part are kept adjacent, because they share most of their work.
    """
    fit_indices = sorted(range(len(fits)), key=lambda i: fits[i].left_out)
    bounds = (len(fits) * group // n_groups for group in range(n_groups + 1))
    return [fit_indices[low:high] for low, high in pairwise(bounds)]


def _store_results(
    results: DataFrame, fit_indices: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Materialize a group's user and movie factors, mapping `fit_no` to the global `fit_indices`."""
    return split_entities(
        results.selectExpr(
            "int(step div 2) AS iteration",
            f"int(array({format_in_list(fit_indices)})[fit_no]) AS fit_no",
            "* EXCEPT (step, fit_no)",
            "if(step % 2 = 0, 'movie', 'user') AS entity",
        )
    )


def _plan_blocks(entities: DataFrame, n_fits: int) -> tuple[PartitionPlan, DataFrame]:
    """Return the partition plan and the heavy ids.

    When a block has many ratings per opposite-side id, one vector serves them all, so the threshold
    for using partial sums rises proportionally. An id that would skew its block is still heavy. The
    threshold is lower when a multi-block partition's partial sums for an entire side are smaller
    than the opposite side's vectors.
    """
    n_ratings, n_users, n_movies = entities.selectExpr(
        "ifnull(sum(n_ratings), 0) div 2",
        "count_if(entity = 'user')",
        "count_if(entity = 'movie')",
    ).first()
    cores = core_count(entities.sparkSession)
    plan = PartitionPlan.to_hold(n_ratings, min(n_users, n_movies), cores, n_fits)
    avg_block_size = n_ratings / plan.n_blocks
    base_threshold = HEAVY_RATINGS_PER_BLOCK * plan.n_blocks

    def compute_threshold(n_ids: int, n_other_ids: int) -> int:
        block_threshold = int(
            max(
                base_threshold,
                avg_block_size * min(base_threshold / max(1, n_other_ids), _SKEW_SHARE),
            )
        )
        if plan.n_lanes < plan.n_blocks and _VECTORS_PER_SUM * n_ids < n_other_ids:
            return min(block_threshold, _VECTORS_PER_SUM * plan.n_lanes)
        return block_threshold

    user_threshold = compute_threshold(n_users, n_movies)
    movie_threshold = compute_threshold(n_movies, n_users)
    return plan, entities.where(
        f"n_ratings > if(entity = 'user', {user_threshold}, {movie_threshold})"
    )


def _assign_partitions(blocks: DataFrame, n_partitions: int) -> DataFrame:
    """Encode blocks compactly, assign their `lane`, and add an inbox row per partition and side."""
    inboxes = blocks.sparkSession.range(n_partitions, numPartitions=1).selectExpr(
        "int(id) AS lane",
        f"{INBOX_BLOCK_ID} AS block",
        "explode(array('user', 'movie')) AS side",
    )
    encoded = blocks.mapInArrow(factor_blocks.code_ratings, blocks.schema)
    assigned = encoded.withColumn("lane", col("block") % n_partitions)
    return assigned.unionByName(inboxes, allowMissingColumns=True)


def _exchange(
    layout: DataFrame, messages: DataFrame, kernel: Callable, half: HalfStep
) -> DataFrame:
    """Shuffle messages to the cached partitions and return the output of `kernel`.

    The cached side is not shuffled. A sort-merge join preserves each partition's row order, so the
    kernel reads the inbox first and then each block in turn.
    """
    routed_messages = messages.repartitionById(half.n_lanes, "addressee").selectExpr(
        "addressee", "struct(*) AS message"
    )
    join_condition = expr(f"lane = addressee AND block = {INBOX_BLOCK_ID}")
    joined = layout.join(routed_messages.hint("merge"), join_condition, "left")
    is_last = kernel is factor_blocks.finish
    output_schema = (
        factor_blocks.RESULTS_SCHEMA
        if is_last
        else from_arrow_schema(factor_blocks.MESSAGES_SCHEMA)
    )
    return joined.mapInArrow(partial(kernel, half), output_schema)


def _build_rating_blocks(
    tagged_ratings: DataFrame,
    heavy_ids: DataFrame,
    n_blocks: int,
    n_partitions: int | None = None,
) -> DataFrame:
    """Shuffle each cell to the one or two blocks that aggregate it for its user and its movie.

    Ratings are shuffled in packed batches, and duplicates are aggregated within each block. Only a
    pair of two heavy ids can have too many duplicates for a block, so Spark pre-aggregates those.
    """
    rows = tagged_ratings.selectExpr(
        "user_id", "movie_id", "smallint(part)", "double(rating)"
    )
    # Safe to broadcast: the number of heavy ids is at most SUMS_PER_PARTITION, or a block's rating
    # count divided by HEAVY_RATINGS_PER_BLOCK.
    for side in SIDES:
        heavy_flags = heavy_ids.where(f"entity = '{side}'").selectExpr(
            f"entity_id AS {side}_id", f"true AS {side}_heavy"
        )
        rows = rows.join(broadcast(heavy_flags), f"{side}_id", "left")
    heavy_pair_cells = (
        rows.where("user_heavy AND movie_heavy")
        .groupBy(*rows.drop("rating").columns)
        .agg(
            expr("count(*) AS n_ratings"),
            expr("avg(rating) AS rating"),
            expr("float(var_pop(rating)) AS variance"),
        )
    )
    remaining_rows = rows.where("user_heavy IS NULL OR movie_heavy IS NULL")
    cells = remaining_rows.selectExpr(
        "*", "1L AS n_ratings", "0F AS variance"
    ).unionByName(heavy_pair_cells)
    side_exprs = (
        f"2 * {hash_bucket_sql(f'{own}_id', n_blocks)} + {side_index}, {own}_id, {own}_heavy IS NOT NULL,"
        f" {hash_bucket_sql(f'{other}_id', n_partitions or n_blocks)}, {other}_id, {other}_heavy IS NOT NULL"
        for side_index, (own, other) in enumerate((SIDES, SIDES[::-1]))
    )
    column_names = "tile, own, own_heavy, other_lane, other, other_heavy"
    return (
        cells.selectExpr(
            f"stack(2, {', '.join(side_exprs)}) AS ({column_names})",
            "part",
            "n_ratings",
            "rating",
            "variance",
        )
        .where("other_heavy OR NOT own_heavy")
        .mapInArrow(
            factor_blocks.pack_cells,
            from_arrow_schema(factor_blocks.PACKED_CELLS_SCHEMA),
        )
        .repartitionById(n_blocks, "block")
        .groupBy("block", "side")
        .applyInArrow(
            factor_blocks.lay_out, from_arrow_schema(factor_blocks.LAYOUT_SCHEMA)
        )
    )


def _compute_initial_stats(
    tagged_ratings: DataFrame, held_out_parts: Sequence[int]
) -> DataFrame:
    """Compute `n_ratings` for every id, and `levels` for every movie.

    `levels` holds the signed square root of the mean rating, excluding each of `held_out_parts` in
    turn. It is added to the movie's first factor at initialization. The users' first factors then
    have a similar magnitude, which is the balance that regularization favors.
    """
    means = (f"avg(if(part = {part}, NULL, rating))" for part in held_out_parts)
    levels = (f"coalesce(sign({mean}) * sqrt(abs({mean})), 0)" for mean in means)
    return aggregate_by_entity(
        tagged_ratings,
        expr("count(*) AS n_ratings"),
        expr(f"if(entity = 'movie', array({', '.join(levels)}), NULL) AS levels"),
    )


def _init_movie_factors(
    entities: DataFrame, settings: FactorSettings, n_partitions: int
) -> DataFrame:
    noise = (
        f"xxhash64({settings.seed}L, entity_id, {dim}) * {double(_INIT_NOISE / 2**63)}"
        for dim in range(settings.rank)
    )
    return entities.where("entity = 'movie'").selectExpr(
        f"{hash_bucket_sql('entity_id', n_partitions)} AS addressee",
        "entity_id AS id",
        "levels",
        f"array({', '.join(noise)}) AS noise",
    )
