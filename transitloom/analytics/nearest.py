"""An exact nearest-neighbour join without a distance limit.

Points and targets are each summarised as bounding boxes on hierarchical grids. From the coarsest grid down,
each point cell prunes the target cells that cannot contain a nearest neighbour: those whose minimum distance
exceeds the smallest maximum distance of any candidate. This leaves few candidates per cell at every level,
however distant the targets are, and avoids both a broadcast and a full cross join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.analytics.proximity import (
    AXES,
    BITS_PER_AXIS,
    BOUNDING_BOX,
    SMALLEST_CELL_M,
    as_other,
    cell_at,
    in_space,
    metres_to_other,
)
from transitloom.functions.columns import exprs
from transitloom.scratch import materialize

# Distances within this tolerance are treated as ties.
TIE_TOLERANCE_M = 1e-6
# The grid is refined until no cell contains more targets than this.
TARGETS_PER_CELL = 32

# A cell's side is eight times that of the level below; the top level has one cell for the whole Earth.
_BITS_PER_LEVEL = 3
_TOP_LEVEL = BITS_PER_AXIS // _BITS_PER_LEVEL
_PRUNING_TOLERANCE_M = 1e-3


def find_nearest_target(
    points: DataFrame, targets: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Return the nearest `target` (a struct of its `ids`) and its distance in `metres` for each point with coordinates.

    Ties go to the smallest ids. Both columns are null if there is no target. The inputs are read several times.
    """
    finest_cell = f"{cell_at(SMALLEST_CELL_M)} AS finest"
    points = in_space(points.selectExpr(*ids, "latitude", "longitude")).selectExpr(
        "*", finest_cell
    )
    deduped_targets = targets.groupBy("latitude", "longitude").agg(
        F.expr(f"min(struct({', '.join(ids)})) AS target")
    )
    targets = in_space(deduped_targets).selectExpr("*", finest_cell)

    target_boxes = materialize(_compute_bounding_boxes(targets, range(_TOP_LEVEL)))
    max_occupancy = (
        target_boxes.groupBy("level").agg(F.expr("max(n_points) AS n_points")).collect()
    )
    leaf_level = max(
        (level for level, n_points in max_occupancy if n_points <= TARGETS_PER_CELL),
        default=0,
    )
    levels = range(_TOP_LEVEL - 1, leaf_level - 1, -1)
    point_boxes = materialize(_compute_bounding_boxes(points, levels))

    candidates = points.sparkSession.range(1).selectExpr(
        "id AS cell", "id AS other_cell"
    )
    for level in levels:
        level_filter = f"level = {level}"
        candidates = _refine_candidates(
            candidates,
            point_boxes.filter(level_filter),
            target_boxes.filter(level_filter),
        )

    leaf_cell = f"{_cell_at_level_sql(leaf_level)} AS cell"
    candidate_targets = candidates.join(
        as_other(targets.selectExpr("*", leaf_cell)), "other_cell"
    )
    return (
        points.selectExpr("*", leaf_cell)
        .join(candidate_targets, "cell", "left")
        .withColumn("metres", metres_to_other())
        .selectExpr(
            *ids,
            "other_target",
            "metres",
            f"min(metres) OVER (PARTITION BY {', '.join(ids)}) AS least",
        )
        .filter(f"metres IS NULL OR metres <= least + {TIE_TOLERANCE_M}")
        .groupBy(*ids)
        .agg(*exprs("min(other_target) AS target", "min(metres) AS metres"))
    )


def _cell_at_level_sql(level: int) -> str:
    """Build SQL for the cell id at `level`: the finest cell id with the low bits of each axis cleared."""
    axis_mask = (1 << BITS_PER_AXIS) - (1 << _BITS_PER_LEVEL * level)
    return f"finest & {sum(axis_mask << BITS_PER_AXIS * i for i in range(len(AXES)))}L"


def _compute_bounding_boxes(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    stack_args = ", ".join(
        f"{level}, {_cell_at_level_sql(level)}, {_cell_at_level_sql(level + 1)}"
        for level in levels
    )
    return (
        points.selectExpr(
            *AXES, f"stack({len(levels)}, {stack_args}) AS (level, cell, parent)"
        )
        .groupBy("level", "cell", "parent")
        .agg(*exprs("count(*) AS n_points", *BOUNDING_BOX))
    )


def _refine_candidates(
    candidates: DataFrame, point_boxes: DataFrame, target_boxes: DataFrame
) -> DataFrame:
    """Expand candidate cell pairs to the next finer level and prune them by their distance bounds."""
    min_dist_sq = " + ".join(
        f"pow(greatest(0, other_min_{a} - max_{a}, min_{a} - other_max_{a}), 2)"
        for a in AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(other_max_{a} - min_{a}, max_{a} - other_min_{a}), 2)"
        for a in AXES
    )
    return (
        candidates.toDF("parent", "other_parent")
        .join(point_boxes, "parent")
        .join(as_other(target_boxes), "other_parent")
        .selectExpr(
            "cell",
            "other_cell",
            f"sqrt({min_dist_sq}) AS near",
            f"sqrt(min({max_dist_sq}) OVER (PARTITION BY cell)) AS far",
        )
        .filter(f"near <= far + {_PRUNING_TOLERANCE_M}")
        .selectExpr("cell", "other_cell")
    )
