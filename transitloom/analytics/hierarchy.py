"""Resolve `parent_station` hierarchies of any depth to their root stations."""

from pyspark.sql import DataFrame

from transitloom.model import STOP_KEY
from transitloom.relational import union_by_name
from transitloom.scratch import store


def stop_hierarchy_roots(stops: DataFrame) -> DataFrame:
    """Resolve each row of `clean_stops` to its root station and depth, or flag it as "dangling" or "cycle".

    Uses pointer jumping: in each iteration an unresolved stop inherits its ancestor's pointer, doubling the
    distance covered, so the iteration count is logarithmic in the longest chain. Each iteration resolves
    at least one stop while any acyclic chain remains; once none is resolved, the rest lead into cycles.
    """
    frontier = store(
        stops.selectExpr(
            *STOP_KEY,
            "station_id AS ancestor",
            "bigint(station_id != stop_id) AS moves",
            "IF(station_id = stop_id, 'root', NULL) AS outcome",
        )
    )
    resolved_dfs = []
    # Always run the first iteration, so that dangling references are detected even in a table with no root.
    while not resolved_dfs or _is_partially_resolved(frontier):
        resolved_dfs.append(frontier.filter("outcome IS NOT NULL"))
        unresolved = frontier.filter("outcome IS NULL")
        frontier = store(
            _jump_pointers(unresolved, union_by_name([*resolved_dfs, unresolved]))
        )
    return union_by_name([*resolved_dfs, frontier]).selectExpr(
        *STOP_KEY,
        "coalesce(outcome, 'cycle') AS outcome",
        "IF(outcome = 'root', ancestor, NULL) AS root_id",
        "int(IF(outcome = 'root', moves, NULL)) AS depth",
    )


def _is_partially_resolved(frontier: DataFrame) -> bool:
    return frontier.selectExpr("count(outcome) BETWEEN 1 AND count(*) - 1").first()[0]


def _jump_pointers(unresolved: DataFrame, all_stops: DataFrame) -> DataFrame:
    ancestors = all_stops.selectExpr(
        "dataset_id", "stop_id AS ancestor", "struct(ancestor, moves, outcome) AS above"
    )
    # Once few stops remain unresolved, this semi join costs only a scan of the ancestors.
    referenced_ancestors = ancestors.join(
        unresolved, ["dataset_id", "ancestor"], "left_semi"
    )
    return unresolved.join(
        referenced_ancestors, ["dataset_id", "ancestor"], "left"
    ).selectExpr(
        *STOP_KEY,
        "above.ancestor",
        "moves + above.moves AS moves",
        "IF(above IS NULL, 'dangling', above.outcome) AS outcome",
    )
