"""Apply corrections by upserting the latest valid record for each key."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from starlens.operators.keys import exclude_keys
from starlens.operators.rows import last_per_key
from starlens.sources.feeds import ARRIVAL_ORDER_COLUMNS
from starlens.sources.storage import materialize
from starlens.sources.tables import BATCH_COLUMN
from starlens.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    ignored_lines: int
    inserted: int = 0
    updated: int = 0


def merge_latest(table: WarehouseTable, validated: DataFrame) -> MergeResult:
    """Upsert validated records into any warehouse table, skipping invalid ones. Never deletes rows.

    Changes are computed by comparing the records with only the stored rows that share their keys.
    Only batches containing a changed row are rewritten, into a new version, so the previous version
    stays intact if the merge is interrupted. Nothing is written if there are no changes.
    """
    spec = table.spec
    validated = materialize(
        validated.select(*ARRIVAL_ORDER_COLUMNS, *spec.columns, "fault")
    )
    valid_rows = validated.filter("fault IS NULL").drop("fault")

    attributes_expr = f"struct({', '.join(spec.attributes)})"
    existing = table.among(valid_rows, BATCH_COLUMN).selectExpr(
        spec.key, BATCH_COLUMN, f"{attributes_expr} AS before"
    )
    changes = materialize(
        last_per_key(valid_rows, [spec.key], ARRIVAL_ORDER_COLUMNS)
        .join(existing, spec.key, "left")
        .filter(f"before IS DISTINCT FROM {attributes_expr}")
        .selectExpr(
            *spec.columns,
            BATCH_COLUMN,
            "if(before IS NULL, 'inserted', 'updated') AS action",
        )
    )
    counts, affected_batches = Counter(), []
    for action, batch, count in (
        changes.groupBy("action", BATCH_COLUMN).count().collect()
    ):
        counts[action] += count
        affected_batches += [batch] if action == "updated" else []
    if counts:
        batch_rows = table.read("loaded_in", "mark_before", BATCH_COLUMN).filter(
            col(BATCH_COLUMN).isin(affected_batches)
        )
        updates = changes.filter("action = 'updated'")
        unchanged = exclude_keys(batch_rows, updates, spec.key, counts["updated"])
        table.rewrite(
            affected_batches, unchanged.unionByName(changes, allowMissingColumns=True)
        )

    result = MergeResult(validated.filter("fault IS NOT NULL").count(), **counts)
    log.log(
        logging.WARNING if result.ignored_lines else logging.INFO,
        "%s: %s",
        spec.name,
        result,
    )
    return result


def read_with_actions(table: WarehouseTable) -> DataFrame:
    """Return rows with the `action` of the last merge that changed data: inserted, updated or kept."""
    latest_action = when(
        ~col(BATCH_COLUMN).isin(list(table.kept_batches())), col("action")
    )
    rows = table.read("action", BATCH_COLUMN).withColumn(
        "action", coalesce(latest_action, lit("kept"))
    )
    return rows.drop(BATCH_COLUMN)
