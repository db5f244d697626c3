"""Withdrawing a batch that was already applied: the warehouse as if it had never landed.

What a faulty batch did is woven into every later state, so it can't be deleted from the history. The
restored warehouse stands beside the current one instead. It shares all typed rows and every state
from before the withdrawn batch, and applies only the batches after it anew, each at its own run
instant. Nothing of the current warehouse or of the landed files is changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.context import open_warehouse
from tillroll.plans.pipeline_jobs import SALES_HISTORY_SQL
from tillroll.plans.warehouse import Warehouse
from tillroll.session import path_exists

#: Tables of typed landed rows, which no batch changes for another.
LOADED = {"raw_sales", "raw_stores", "raw_features", "enriched"}


class RestoredWarehouse(Warehouse):
    """``current`` without ``withdrawn``; :meth:`refresh` applies the batches after it anew.

    Later batches are added by the next refresh, once the current warehouse has them.
    """

    view = None

    def __init__(self, current: Warehouse, withdrawn: int):
        super().__init__(current.spark, f"{current.location}/without/batch-{withdrawn}", current.landed)
        self.current = current
        self.withdrawn = withdrawn

    def _part_dir(self, table: str, batch_no: int) -> str:
        shared = table in LOADED or batch_no < self.withdrawn
        return (self.current if shared else super())._part_dir(table, batch_no)

    def _read_table(self, table: str) -> DataFrame:
        if table in LOADED:
            return self.current._read_table(table)
        before = self.current._read_table(table).where(F.col("batch_no") < self.withdrawn)
        if table == "history":
            # A version that the withdrawn batch or a later one closed is open again.
            stands = F.col("closed_by").isNull() | (F.col("closed_by") < self.withdrawn)
            before = before.withColumns({c: F.when(stands, F.col(c)) for c in ("closed_by", "valid_to")})
        if not path_exists(self.spark, self._dir(table)):
            return before
        return before.unionByName(super()._read_table(table))

    def _has_runs(self) -> bool:
        return self.current._has_runs()

    def landed_batches(self) -> dict[int, tuple[dt.datetime, str]]:
        applied = {b for b, _ in self.current.completed()} - {self.withdrawn}
        return {b: run for b, run in self.current.landed_batches().items() if b in applied}

    def _load_pending(self, pending: list[tuple[int, dt.datetime]]) -> dict[str, dict[int, int]]:
        """The rows are loaded already; only their counts are needed."""
        runs = {r["batch_no"]: r for r in self.current._run_records()}
        return {"raw_sales": {b: runs[b]["sales_rows"] for b, _ in pending},
                "enriched": {b: runs[b]["enriched_rows"] for b, _ in pending}}


def withdraw_batch(current: Warehouse, batch_no: int) -> RestoredWarehouse:
    """The warehouse without ``batch_no``, brought up to date; a batch that never landed changes nothing."""
    restored = RestoredWarehouse(current, batch_no)
    restored.refresh()
    return restored


def batch_withdrawal(spark: SparkSession, source_dir: str, batch_no: int = 2) -> DataFrame:
    """The versioned sales history as if the batch had never landed."""
    return withdraw_batch(open_warehouse(spark, source_dir), batch_no).history()


BATCH_WITHDRAWAL_SQL = SALES_HISTORY_SQL.replace(
    "FROM extract_manifest", "FROM extract_manifest WHERE batch_no <> 2", 1)
