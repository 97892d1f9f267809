"""Exact farthest-first traversal (Gonzalez 1985) of point sets too large for a single task.

The traversal starts at the smallest ``point_id`` and repeatedly adds the point farthest from the
current centers (smallest ID on ties) until it has ``k`` centers or covers every point exactly.

Finding one center per pass would take ``k`` passes. Instead, a full sequence is proposed from a
small candidate pool and verified in one pass: each block of points emits its farthest point from
every prefix of the proposal, and the top candidates are added to the pool. If the proposal is then
unchanged, it is the exact traversal. Otherwise, the next one is correct for at least one more step.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallygrid.functions.arrays import (
    blocks,
    get_coordinates,
    find_nearest_centers,
    squared_norms,
    with_columns,
)
from tallygrid.functions.geometry import is_valid_point
from tallygrid.operators.proximity import select_valid_positions
from tallygrid.parameters import check_count
from tallygrid.plans.grouping import repartition_and_group
from tallygrid.plans.joins import SmallLookup
from tallygrid.plans.ordering import top_k_per_group
from tallygrid.plans.scratch import cached, materialize
from tallygrid.settings import TASK_ROWS, shuffle_partitions

POINT_COLUMNS = ("point_id", "x", "y")

# Candidates added to the pool per step and pass. The true farthest point always ranks first.
_N_CANDIDATES = 32

# Blocks of this many points stay in the CPU cache from one step to the next.
_CACHED_ROWS = 50_000


def _block_rows(spark: SparkSession) -> int:
    return min(TASK_ROWS.get(spark), _CACHED_ROWS)


def _traverse(
    table: pa.Table, steps: int, proposal: pa.Table | None = None
) -> pa.Table:
    """Return the farthest row at each step, with its ``center_rank`` and squared distance ``gap``.

    Until ``proposal`` is exhausted, its rows are used as centers instead of the farthest rows. An
    optional ``d2`` column gives the squared distances to existing centers.
    """
    table = table.sort_by("point_id")
    x, y = get_coordinates(table)
    has_initial_d2 = "d2" in table.column_names
    min_d2 = (
        table["d2"].to_numpy().copy() if has_initial_d2 else np.full(len(x), np.inf)
    )
    proposed_centers = (
        zip(*get_coordinates(proposal.sort_by("center_rank"))) if proposal else iter(())
    )
    rows, row_d2 = [], []
    while len(rows) < steps and min_d2.size and min_d2[row := min_d2.argmax()] > 0:
        rows.append(row)
        row_d2.append(min_d2[row])
        center_x, center_y = next(proposed_centers, (x[row], y[row]))
        np.minimum(min_d2, squared_norms(x - center_x, y - center_y), out=min_d2)
    return with_columns(
        table.take(np.array(rows, dtype=np.intp)),
        center_rank=np.arange(1, len(rows) + 1, dtype=np.int32),
        gap=np.array(row_d2, dtype=np.float64),
    )


def _traversed_schema(points: DataFrame) -> str:
    return f"{_schema_ddl(points, points.columns)}, center_rank int, gap double"


def _schema_ddl(df: DataFrame, names: Sequence[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{name} {types[name]}" for name in names)


def _select_top_candidates(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    best = top_k_per_group(
        candidates, [desc("gap"), "point_id"], _N_CANDIDATES, [*by, "center_rank"]
    )
    return best.drop("center_rank", "gap", "rank")


def farthest_first(points: DataFrame, k: int) -> DataFrame:
    """Return each center's ``center_rank, point_id, x, y`` and the covering ``radius`` once added.

    If ``points`` has a column ``d2`` of squared distances to existing centers, the traversal
    continues from those. The points are never shuffled; only the candidate pool is collected.
    """
    check_count("k", k)
    spark = points.sparkSession
    distance_columns = ["d2"] if "d2" in points.columns else []
    points = points.where(is_valid_point()).select(*POINT_COLUMNS, *distance_columns)
    block_rows = _block_rows(spark)

    def collect_candidates(proposal: pa.Table | None) -> pa.Table:
        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, block_rows):
                yield from _traverse(block, k + 1, proposal).to_batches()

        return _select_top_candidates(
            points.mapInArrow(find_candidates, _traversed_schema(points))
        ).toArrow()

    # Run k + 1 steps, because the last step's gap gives the covering radius of the k centers.
    with cached(points):
        pool, previous_proposal = collect_candidates(None), None
        while (proposal := _traverse(pool, k + 1)) != previous_proposal:
            pool, previous_proposal = (
                pa.concat_tables([pool, collect_candidates(proposal)]),
                proposal,
            )
            pool = pool.take(
                np.unique(pool["point_id"].to_numpy(), return_index=True)[1]
            )
    centers = proposal.select(["center_rank", *POINT_COLUMNS]).slice(0, k)
    radii = np.sqrt(
        np.append(proposal["gap"].to_numpy(), 0.0)[1 : centers.num_rows + 1]
    )
    return spark.createDataFrame(centers.append_column("radius", [radii]))


class ShardedGroups:
    """Groups of points, each split evenly into shards that fit in one task.

    ``sizes`` has the ``by`` columns and ``count``. Groups missing from it are excluded.
    """

    def __init__(self, points: DataFrame, by: Sequence[str], sizes: DataFrame) -> None:
        self._by = list(by)
        self._keys = [*by, "shard"]
        n_shards = ceil(col("count") / _block_rows(points.sparkSession))
        self.groups = SmallLookup(sizes.select(*by, n_shards.alias("n_shards")), by)
        self.shards = (
            self.groups.join(points)
            .select(
                *by,
                *POINT_COLUMNS,
                pmod(xxhash64("point_id"), "n_shards").alias("shard"),
            )
            .repartition(shuffle_partitions(points.sparkSession), *self._keys)
        )

    def _beside(self, centers: DataFrame) -> PandasCogroupedOps:
        """Cogroup each shard with a copy of its group's centers."""
        shard = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
        replicated = self.groups.join(centers).select(
            *self._by, shard, "center_rank", "x", "y"
        )
        return self.shards.groupBy(*self._keys).cogroup(replicated.groupBy(*self._keys))

    def coverage(self, centers: DataFrame) -> DataFrame:
        """Return the nearest-point count ``weight`` and ``max_d2`` per group and ``center_rank``."""
        center_keys = [*self._by, "center_rank"]

        def compute_coverage(shard: pa.Table, group_centers: pa.Table) -> pa.Table:
            group_centers = group_centers.sort_by("center_rank")
            nearest, d2 = find_nearest_centers(*get_coordinates(shard), group_centers)
            max_d2 = np.zeros(group_centers.num_rows)
            np.maximum.at(max_d2, nearest, d2)
            weight = np.bincount(nearest, minlength=group_centers.num_rows)
            return with_columns(
                group_centers.select(center_keys), weight=weight, max_d2=max_d2
            )

        return (
            self._beside(centers)
            .applyInArrow(
                compute_coverage,
                f"{_schema_ddl(centers, center_keys)}, weight long, max_d2 double",
            )
            .groupBy(*center_keys)
            .agg(F.sum("weight").alias("weight"), F.max("max_d2").alias("max_d2"))
        )

    def traverse(self) -> DataFrame:
        """Find each group's ``param_k`` centers, keeping pools and proposals as DataFrames."""
        by = self._by
        columns = [*self._by, *POINT_COLUMNS]
        schema = _traversed_schema(self.shards.select(*columns))

        def find_candidates(rows: pa.Table, proposal: pa.Table | None) -> pa.Table:
            steps = rows["param_k"][0].as_py() if rows.num_rows else 0
            return _traverse(rows.select(columns), steps, proposal)

        def propose_centers(rows: pa.Table) -> pa.Table:
            return find_candidates(rows, None)

        with cached(self.shards):
            initial_candidates = self.shards.groupBy(*self._keys).applyInArrow(
                propose_centers, schema
            )
            pool, previous_proposal = (
                materialize(_select_top_candidates(initial_candidates, by)),
                None,
            )
            while True:
                proposal = materialize(
                    pool.groupBy(*by).applyInArrow(propose_centers, schema).drop("gap")
                )
                if (
                    previous_proposal is not None
                    and proposal.subtract(previous_proposal).isEmpty()
                ):
                    return proposal
                candidates = _select_top_candidates(
                    self._beside(proposal).applyInArrow(find_candidates, schema), by
                )
                pool = materialize(
                    pool.union(candidates).dropDuplicates([*by, "point_id"])
                )
                previous_proposal = proposal


def farthest_first_per_group(
    points: DataFrame,
    by: Sequence[str],
    max_group_size: int | None = None,
    weighted: bool = False,
) -> DataFrame:
    """Traverse each group and return ``*by, point_id, x, y, center_rank`` for every center.

    ``by`` includes ``param_k``, the requested number of centers. Groups that fit in one task are
    traversed locally, and larger ones are sharded. ``max_group_size`` is a known upper bound that
    can avoid counting group sizes. If ``weighted``, a column ``weight`` counts the group's points
    nearest to each center, with ties broken by the lowest rank.
    """
    points = select_valid_positions(points, by)
    task_rows = TASK_ROWS.get(points.sparkSession)
    schema = f"{_schema_ddl(points, points.columns)}, center_rank int"
    if weighted:
        schema += ", weight long"

    def traverse_group(group: pa.Table) -> pa.Table:
        centers = _traverse(group, group["param_k"][0].as_py()).drop_columns("gap")
        if not weighted:
            return centers
        nearest, _ = find_nearest_centers(*get_coordinates(group), centers)
        return with_columns(centers, weight=np.bincount(nearest))

    def traverse_small_groups(df: DataFrame) -> DataFrame:
        return repartition_and_group(df, by).applyInArrow(traverse_group, schema)

    if max_group_size is not None and max_group_size <= task_rows:
        return traverse_small_groups(points)
    sharded = ShardedGroups(
        points, by, points.groupBy(*by).count().where(col("count") > task_rows)
    )
    if not sharded.groups.n_rows:
        return traverse_small_groups(points)
    centers = sharded.traverse()
    if weighted:
        centers = centers.join(
            sharded.coverage(centers).drop("max_d2"), [*by, "center_rank"]
        )
    return traverse_small_groups(sharded.groups.join(points, "anti")).unionByName(
        centers
    )
