"""Track the load state of each numbered delivery so that failed loads can be recovered.

<warehouse>/_journal/delivery_no=7/mark    the high-water mark at the start of the first run
<warehouse>/_journal/delivery_no=7/run=1   the load result of each file in that run
<warehouse>/_receipts/delivery_no=7        completion marker, written once all six files load
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from starlens.loading.strict import LOADED, NOT_RUN, LoadResult, high_water_mark
from starlens.schema import SALES, TABLES
from starlens.session import create_local_df
from starlens.sources.feeds import delivery_folder, list_deliveries
from starlens.sources.storage import Storage
from starlens.sources.warehouse import Warehouse


class LoadJournal:
    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._storage = Storage(warehouse.spark, warehouse.location)
        self._entries = f"{warehouse.location}/_journal"
        self._receipts = f"{warehouse.location}/_receipts"

    def begin(self, delivery_no: int) -> int:
        """Return the original high-water mark, which the first run saves before any other write."""
        path = f"{delivery_folder(self._entries, delivery_no)}/mark"
        if not self._storage.exists(path):
            self._storage.write_text(
                path, str(high_water_mark(self._warehouse.table(SALES)))
            )
        return int(self._storage.read_text(path))

    def record(self, delivery_no: int, results: Sequence[LoadResult]) -> None:
        """Record a run's results, and write the completion marker once all files are loaded."""
        folder = delivery_folder(self._entries, delivery_no)
        run_no = len(self._storage.numbered(folder, "run=")) + 1
        self._storage.write_text(
            f"{folder}/run={run_no}", json.dumps([asdict(r) for r in results])
        )
        file_results = self._standing(folder)
        marker_path = delivery_folder(self._receipts, delivery_no)
        if all(
            result.status == LOADED for result in file_results
        ) and not self._storage.exists(marker_path):
            self._storage.write_text(
                marker_path, "".join(f"{result}\n" for result in file_results)
            )

    def finished(self) -> set[int]:
        return set(list_deliveries(self._warehouse.spark, self._receipts))

    def outstanding(self) -> DataFrame:
        """Return one row per file not yet loaded, with the reason and original high-water mark."""
        spark = self._warehouse.spark
        finished = self.finished()
        rows = (
            (
                delivery_no,
                result.table_name,
                result.status,
                result.reason,
                self.begin(delivery_no),
            )
            for delivery_no, folder in list_deliveries(spark, self._entries).items()
            if delivery_no not in finished
            for result in self._standing(folder)
            if result.status != LOADED
        )
        columns = (
            "table_name string, status string, reason string, original_mark bigint"
        )
        return create_local_df(spark, rows, f"delivery_no int, {columns}")

    def _standing(self, folder: str) -> list[LoadResult]:
        """Return each file's successful load result, or its latest result if it never loaded."""
        results_by_table = {
            spec.name: LoadResult(spec.name, NOT_RUN) for spec in TABLES
        }
        for run_no in self._storage.numbered(folder, "run="):
            for entry in json.loads(self._storage.read_text(f"{folder}/run={run_no}")):
                if results_by_table[entry["table_name"]].status != LOADED:
                    results_by_table[entry["table_name"]] = LoadResult(**entry)
        return list(results_by_table.values())
