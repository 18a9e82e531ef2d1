"""Prefix filtering for an exact set similarity join across classes, avoiding an all-pairs comparison.

Elements are ordered globally by ascending frequency. The overlap of two sets is bounded by the number of elements
each has from their first shared element onward, so similar sets must share an element in their prefixes
(Xiao et al., 2008). Elements that occur in only one class cannot match across classes and are dropped. Passages
shared by many sets sort last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.scratch import store

_ROUNDING_TOLERANCE = 1e-9


def find_cross_class_candidates(elements: DataFrame, threshold: float) -> DataFrame:
    """Return (`node`, `other_node`) pairs from different classes whose Jaccard similarity may reach `threshold`.

    `elements` has one row per `element` of each set, along with the set's `node`, `component` and `size`.
    """
    element_stats = elements.groupBy("element").agg(
        F.count("*").alias("n_sets"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    cross_class_elements = elements.join(
        store(element_stats.filter("crosses").drop("crosses")), "element"
    )
    remaining_expr = "row_number() OVER (PARTITION BY node ORDER BY n_sets DESC, element) AS remaining"
    ranked = cross_class_elements.selectExpr(*elements.columns, remaining_expr)
    probe_prefixes = store(
        ranked.filter(f"remaining >= {threshold - _ROUNDING_TOLERANCE} * size")
    )

    overlap_ratio = threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    is_candidate = f"other_size <= size AND least(remaining, other_remaining) >= {overlap_ratio} * (size + other_size)"
    index_prefixes = probe_prefixes.filter(
        f"remaining >= {2 * overlap_ratio} * size"
    ).select(
        "element",
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("node", "component", "size", "remaining")
        ),
    )
    # Prune against each class's best-case bounds first, so a large class contributes only one row per element.
    class_bounds = index_prefixes.groupBy("element", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_remaining").alias("other_remaining"),
    )
    candidates = probe_prefixes.join(class_bounds, "element").filter(
        f"component != other_component AND {is_candidate}"
    )
    pairs = candidates.select(*probe_prefixes.columns, "other_component").join(
        index_prefixes, ["element", "other_component"]
    )
    return pairs.filter(is_candidate).select("node", "other_node").distinct()
