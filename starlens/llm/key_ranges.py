"""Range partitioning with explicit boundaries, which `repartitionByRange` does not expose."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    lit,
    struct,
    try_element_at,
    when,
)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large array literal, passed to Spark in one call instead of one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def range_index(key: Column, boundaries: Sequence[str]) -> Column:
    """Return the number of sorted `boundaries` less than or equal to `key`, using binary search."""
    boundaries_array = array_literal(boundaries, "string")
    steps = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance_search(acc: Column, step: Column) -> Column:
        next_index = acc["number"] + step
        can_advance = try_element_at(boundaries_array, next_index) <= acc["key"]
        return acc.withField(
            "number", when(can_advance, next_index).otherwise(acc["number"])
        )

    initial_state = struct(lit(0).alias("number"), key.alias("key"))
    return aggregate(array_literal(steps, "int"), initial_state, advance_search)[
        "number"
    ]
