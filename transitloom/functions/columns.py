"""Helpers for building column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions for methods that only accept columns, such as `agg`."""
    return [F.expr(expression) for expression in expressions]


def lookup(
    mapping: Mapping[str, object], key: ColumnOrName, value_type: str = "string"
) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(mapping))), f"map<string,{value_type}>"), key
    )


def min_struct(*col_names: str) -> Column:
    """Return each group's lexicographic minimum of the columns, nulls last, as a struct with their names."""
    fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in col_names)
    return F.expr(f"min(struct({fields}))")


def content_digest(*col_names: str) -> Column:
    """Compute an order-independent digest of each group's rows without collecting them."""
    row_json = f"to_json(struct({', '.join(col_names)}))"
    return F.expr(
        f"md5(concat_ws(',', count(*), bit_xor(xxhash64({row_json})), sum(hash({row_json}))))"
    )
