"""The batch refresh pipeline and the warehouse it maintains.

Each landed batch runs end to end: the three raw loads, the wide sales table, the date and store
dimensions, and one step of the versioned sales history. Every table is partitioned by
``batch_no`` and each run writes only its own partitions; the run record is written last and is
what marks the batch complete. Readers only look at completed batches, so a failed run leaves the
last complete state readable, a restart skips completed batches, and applying a batch twice adds
nothing.

Layout under the warehouse location::

    raw_sales/batch_no=b        typed sales rows of batch b
    raw_stores/batch_no=b       typed store rows
    raw_features/batch_no=b     typed feature rows
    enriched/batch_no=b         the wide sales table of batch b, without what all its rows have in common
    date_dim/batch_no=b         date dimension after batch b
    store_dim/batch_no=b        store and department dimension after batch b
    history/batch_no=b/part=open     versions opened by batch b
    history/batch_no=b/part=closed   versions of earlier refreshes closed at batch b's run instant
    history/batch_no=b/part=status   change status of each key that batch b reports without opening a version
    quarantine/batch_no=b       sales rows kept out of the history, with the reason
    runs/batch_no=b             the run record (counts), written last

The history is stored as changes. A version that is opened and closed by batches applied together is written
once, with both instants. Now and then a batch also writes the versions it left as they were, so that the
versions open after it lie in one place; later states start from there. The first of several batches applied
together does so, the last of them if they closed over half as many versions as are open, and a single one
once the versions opened since the last time exceed half of those open. So stored rows grow with changes, and reading a state touches few rows besides its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import business_key, date_key
from tillroll.functions.columns import INVALID
from tillroll.operators.dims import update_date_dim, update_store_dim
from tillroll.operators.enrich import AUDIT_COLUMNS, enrich, sales_facts, with_audit
from tillroll.operators.loads import type_features, type_sales, type_stores
from tillroll.operators.scd import scd2_steps
from tillroll.schemas import (
    CARRIED, ENRICHED_COLUMNS, FACT_KEY, HISTORY_COLUMNS, OPEN_END, TRACKED, VERSION_VIEW_COLUMNS,
)
from tillroll.sources.extracts import LandedExtracts
from tillroll.session import open_files, path_exists, setting
from tillroll.sources.tables import publish_view

RUN_COLUMNS = (
    "batch_no", "run_ts", "sales_rows", "enriched_rows", "keys_new", "keys_changed", "keys_same",
    "keys_absent", "keys_skipped", "open_versions", "total_versions", "dates", "store_dept_pairs",
)

#: So many sales rows are dealt to one task when they are joined or the history advances: few enough to sort in memory.
ROWS_PER_TASK = 250_000

#: A task writes to so many partitions of a table at once. With more, it sorts the rows of the others.
OPEN_FILES = 24

#: Up to so many skipped keys are sent to every task that looks for their sales rows.
FEW_KEYS = 1_000_000


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


class Warehouse:
    """State tables of the pipeline at ``location``, fed from ``landed``."""

    #: Name of the view that a refresh publishes the versions under; None for no view.
    view: str | None = "sales_versions"

    def __init__(self, spark: SparkSession, location: str, landed: LandedExtracts):
        self.spark = spark
        self.location = location.rstrip("/")
        self.landed = landed
        self._records: list[Row] | None = None

    # -- paths and partition reads ---------------------------------------------------------

    def _dir(self, table: str) -> str:
        return f"{self.location}/{table}"

    def _part_dir(self, table: str, batch_no: int) -> str:
        return f"{self._dir(table)}/batch_no={batch_no}"

    def _read_table(self, table: str) -> DataFrame:
        df = self.spark.read.option("basePath", self._dir(table)).parquet(self._dir(table))
        return df.withColumn("batch_no", F.col("batch_no").cast("bigint"))

    def _read_part(self, table: str, batch_no: int) -> DataFrame:
        """One batch's partition (partition pruning keeps the scan to that folder)."""
        return self._read_table(table).where(F.col("batch_no") == batch_no)

    def _read_upto(self, table: str, last: int) -> DataFrame:
        return self._read_table(table).where(F.col("batch_no") <= last)

    # -- run bookkeeping --------------------------------------------------------------------

    def run_log(self) -> DataFrame:
        """One row per completed batch with its counts (see ``batch_refresh``)."""
        if not self._has_runs():
            schema = ", ".join(
                f"{c} {'timestamp_ntz' if c == 'run_ts' else 'bigint'}" for c in RUN_COLUMNS
            )
            return self.spark.createDataFrame([], schema)
        return self._read_table("runs").select(*RUN_COLUMNS).orderBy("batch_no")

    def _has_runs(self) -> bool:
        return path_exists(self.spark, self._dir("runs"))

    def completed(self) -> list[tuple[int, dt.datetime]]:
        """Completed batches and their run instants, ascending (one small row per batch).

        Read once per warehouse object and kept up to date by :meth:`refresh`.
        """
        return [(r["batch_no"], r["run_ts"]) for r in self._run_records()]

    def _run_records(self) -> list[Row]:
        """The stored run records, ascending: counts, file digest, ``state_from``, the batch whose open
        versions the state after this batch starts from, and ``applied_from``, the first of the batches
        applied together with this one."""
        if self._records is None:
            self._records = []
            if self._has_runs():
                rows = self._read_table("runs").collect()
                self._records = sorted(rows, key=lambda r: r["batch_no"])
        return self._records

    def last_batch(self) -> int:
        done = self.completed()
        if not done:
            raise RuntimeError("no batch has been applied yet; run refresh() first")
        return done[-1][0]

    def landed_batches(self) -> dict[int, tuple[dt.datetime, str]]:
        """Run instant of every landed batch, ascending, and a digest of its manifest rows."""
        manifest = self.landed.manifest()
        digest = F.sum(F.xxhash64(*manifest.columns).cast("decimal(38,0)")).cast("string")
        rows = manifest.groupBy("batch_no").agg(
            F.max("landed_at").alias("run_ts"), digest.alias("digest")).orderBy("batch_no").collect()
        return {r["batch_no"]: (r["run_ts"], r["digest"]) for r in rows}

    # -- the pipeline ----------------------------------------------------------------------

    def refresh(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Apply every landed batch not yet completed, in batch order, then publish the
        versions as a view; returns the run log.

        The raw loads and the wide table of all pending batches are built first, each in one
        job that scans the landed extracts once. The history then advances by all of them in one pass,
        the dimensions batch by batch.
        """
        self._records = None
        done = {b for b, _ in self.completed()}
        landed = self.landed_batches()
        wanted = None if batches is None else set(batches)
        prev = max(done) if done else None
        pending = []
        for batch_no, (run_ts, _) in landed.items():
            if batch_no in done:
                continue
            if wanted is not None and batch_no not in wanted:
                break
            if prev is not None and batch_no < prev:
                raise RuntimeError(f"batch {batch_no} landed after batch {prev} was applied")
            pending.append((batch_no, run_ts))
        for r in self._run_records():
            if landed.get(r["batch_no"], (None, None))[1] != r["files"]:
                raise RuntimeError(f"the files of batch {r['batch_no']} changed after it was applied")
        if not pending:
            if done:
                self.versions(self.view)
            return self.run_log().orderBy("batch_no")
        try:
            counts = self._load_pending(pending)
        except PySparkException as error:
            if INVALID not in str(error):
                raise
            # Some pending batch holds a bad number. Go batch by batch so that every batch before
            # it still completes; the failing batch then raises and stops the refresh.
            counts = None
        for step in [pending] if counts is not None else [[run] for run in pending]:
            step_counts = counts if counts is not None else self._load_pending(step)
            try:
                self._apply(step, prev, step_counts, {b: landed[b][1] for b, _ in step})
            finally:
                self._records = None
            prev = step[-1][0]
        self.versions(self.view)
        return self.run_log().orderBy("batch_no")

    def _write_batches(self, df: DataFrame, table: str, batches: list[int]) -> dict[int, int]:
        """Write ``df`` (with ``batch_no``) replacing only its batches' partitions of ``table``;
        returns their row counts."""
        self._write_partitions(df, table, "batch_no")
        # Without columns to read, Spark counts from the files' footers.
        stored = self._read_table(table).where(F.col("batch_no").isin(batches)).groupBy("batch_no").count().collect()
        return dict.fromkeys(batches, 0) | {r["batch_no"]: r["count"] for r in stored}

    def _write_partitions(self, df: DataFrame, table: str, *columns: str) -> None:
        """Write ``df``, replacing only those partitions of ``table`` that it has rows for."""
        with open_files(self.spark, OPEN_FILES):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*columns).parquet(self._dir(table)))

    def _load_pending(self, pending: list[tuple[int, dt.datetime]]) -> dict[str, dict[int, int]]:
        """Raw loads and the wide table of every pending batch, one job per table.

        A number field that is not a number fails the raw load job; since nothing is marked
        complete, every pending batch stays pending and the last complete state is untouched.
        """
        spark = self.spark
        batches = [b for b, _ in pending]
        manifest = self.landed.manifest().where(F.col("batch_no").isin(batches))
        counts: dict[str, dict[int, int]] = {}
        loads = (
            ("raw_stores", type_stores, "stores"),
            ("raw_sales", type_sales, "department"),
            ("raw_features", type_features, "fact"),
        )
        for table, typer, kind in loads:
            counts[table] = self._write_batches(typer(self.landed.text(kind), manifest), table, batches)
        runs = spark.createDataFrame(
            [(b, ts.strftime("%Y-%m-%d %H:%M:%S.%f")) for b, ts in pending],
            "batch_no bigint, run_ts string",
        ).select("batch_no", F.col("run_ts").cast("timestamp_ntz"))
        picked = F.col("batch_no").isin(batches)
        tasks = 1 + sum(counts["raw_sales"].values()) // ROWS_PER_TASK
        wide = enrich(
            self._read_table("raw_sales").where(picked),
            self._read_table("raw_features").where(picked),
            self._read_table("raw_stores").where(picked),
            runs,
            tasks=tasks,
        ).drop(*AUDIT_COLUMNS)
        # Spark deals joined rows to this many tasks if it is more than asked for.
        with setting(spark, "spark.sql.shuffle.partitions", str(tasks)):
            counts["enriched"] = self._write_batches(wide, "enriched", batches)
        return counts

    def _apply(
        self, runs: list[tuple[int, dt.datetime]], prev: int | None, counts: dict[str, dict[int, int]],
        files: dict[int, str],
    ) -> None:
        """Advance history and dimensions by ``runs`` and record them complete, in batch order."""
        changes = self._write_history(runs, prev, counts["raw_sales"])
        records = self._run_records()
        state = records[-1].asDict() if records else {"open_versions": 0, "total_versions": 0}
        for b, run_ts in runs:
            dates, pairs = self._write_dimensions(b, prev, ts_literal(run_ts))
            sales = self._read_part("raw_sales", b)
            status = self._read_part("history", b).where(F.col("part") == "status")
            n = changes[b]
            self._quarantine(sales, status, n["skipped"]).write.mode("overwrite").parquet(
                self._part_dir("quarantine", b))
            state = {
                "run_ts": run_ts, "sales_rows": counts["raw_sales"][b], "enriched_rows": counts["enriched"][b],
                **{f"keys_{s}": n[s] for s in ("new", "changed", "same", "skipped")},
                "keys_absent": state["open_versions"] - n["changed"] - n["same"] - n["skipped_open"],
                "open_versions": state["open_versions"] + n["new"],
                "total_versions": state["total_versions"] + n["new"] + n["changed"],
                "dates": dates, "store_dept_pairs": pairs,
            }
            schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'run_ts' else 'bigint'}" for c in RUN_COLUMNS[1:])
            self.spark.createDataFrame([tuple(state[c] for c in RUN_COLUMNS[1:])], schema).withColumns(
                {"files": F.lit(files[b]), "state_from": F.lit(n["state_from"]).cast("bigint"),
                 "applied_from": F.lit(runs[0][0]).cast("bigint")}
            ).coalesce(1).write.mode("overwrite").parquet(self._part_dir("runs", b))
            prev = b

    def _write_dimensions(self, b: int, prev: int | None, ts: Column) -> tuple[int, int]:
        """Write both dimensions as they are after batch ``b``; returns their row counts."""
        enriched = self._read_part("enriched", b)
        rows = []
        for table, update in (("date_dim", update_date_dim), ("store_dim", update_store_dim)):
            before = None if prev is None else self._read_part(table, prev).drop("batch_no")
            obs = Observation(table)
            after = update(before, enriched, ts).observe(obs, F.count(F.lit(1)).alias("rows"))
            after.write.mode("overwrite").parquet(self._part_dir(table, b))
            rows.append(obs.get["rows"])
        return rows[0], rows[1]

    def _write_history(
        self, runs: list[tuple[int, dt.datetime]], prev: int | None, sales_rows: dict[int, int],
    ) -> dict[int, dict[str, int]]:
        """Write what ``runs`` change in the history, in one pass over their sales facts.

        Returns per batch how many keys have which status, how many skipped keys had an open version,
        and ``state_from``.
        """
        batches = [b for b, _ in runs]
        first = batches[0]
        records = self._run_records()
        base, whole_state = first, True
        if prev is not None:
            before = records[-1]
            base = before["state_from"]
            since = sum(r["keys_new"] + r["keys_changed"] for r in records if r["applied_from"] > base)
            whole_state = len(runs) > 1 or 2 * since > before["open_versions"]
        versions = records[-1]["open_versions"] if records else 0
        tasks = 1 + (versions + sum(sales_rows[b] for b in batches)) // ROWS_PER_TASK

        picked = F.col("batch_no").isin(batches)
        facts = sales_facts(*[self._read_table(f"raw_{t}").where(picked) for t in ("sales", "features", "stores")],
                            tasks=tasks)
        run_of = F.create_map(*[c for b, ts in runs for c in (F.lit(b).cast("bigint"), ts_literal(ts))])
        steps = scd2_steps(None if prev is None else self.open_versions(prev),
                           facts.withColumn("run_ts", run_of[F.col("batch_no")]), FACT_KEY, TRACKED, CARRIED, first)
        for b in batches:
            if path_exists(self.spark, self._part_dir("history", b)):
                # Left by a run that was stopped: a part that this run has no rows for must not stay.
                steps.limit(0).drop("batch_no").write.mode("overwrite").partitionBy("part").parquet(
                    self._part_dir("history", b))
        if not whole_state:
            steps = steps.where((F.col("part") != "open") | self._opened())
        self._write_partitions(steps, "history", "batch_no", "part")
        told = self._read_table("history").where(picked & ((F.col("part") == "status") | self._opened()))
        keys = {(r["batch_no"], r["status"], r["known"]): r["count"]
                for r in told.groupBy("batch_no", "status", "known").count().collect()}
        changes = {
            b: {s: keys.get((b, s, True), 0) + keys.get((b, s, False), 0) for s in ("new", "changed", "same", "skipped")}
            | {"skipped_open": keys.get((b, "skipped", True), 0), "state_from": first if whole_state else base}
            for b in batches}
        last = batches[-1]
        if 2 * sum(changes[b]["changed"] for b in batches[1:]) > versions + sum(n["new"] for n in changes.values()):
            # Reading the last state would touch many closed versions: store it once more by itself.
            earlier = self._read_table("history").where(F.col("batch_no").between(first, last - 1))
            kept = earlier.where((F.col("part") == "open") & F.col("closed_by").isNull())
            kept.withColumn("status", F.lit("same")).drop("batch_no", "part").write.mode("append").parquet(
                f"{self._part_dir('history', last)}/part=open")
            changes[last]["state_from"] = last
        return changes

    @staticmethod
    def _opened() -> Column:
        """Whether a stored row of the history is a version that its batch opened."""
        return (F.col("part") == "open") & F.col("status").isin("new", "changed")

    @staticmethod
    def _quarantine(sales: DataFrame, status: DataFrame, n_skipped: int) -> DataFrame:
        """Sales rows kept out of the history: NULL key parts, or one of the ``n_skipped`` keys that the
        batch reports twice with different values."""
        cols = ["extract_id", "store_id", "dept_id", "dt", "weekly_sales"]
        null_key = (
            F.col("store_id").isNull() | F.col("dept_id").isNull() | F.col("dt").isNull()
        )
        nulls = sales.where(null_key).select(*cols, F.lit("null_key").alias("reason"))
        skipped = status.where(F.col("status") == "skipped").select(*FACT_KEY)
        if n_skipped <= FEW_KEYS:
            # Then the sales rows need no shuffle.
            skipped = F.broadcast(skipped)
        keyed = sales.where(~null_key).withColumn("date_id", date_key("dt"))
        conflicting = keyed.join(skipped, list(FACT_KEY), "left_semi").select(
            *cols, F.lit("conflicting_key").alias("reason")
        )
        return nulls.unionByName(conflicting)

    # -- readers ---------------------------------------------------------------------------

    def raw(self, table: str) -> DataFrame:
        """All completed batches of ``raw_sales``, ``raw_stores`` or ``raw_features``."""
        return self._read_upto(table, self.last_batch())

    def enriched(self) -> DataFrame:
        rows = self._read_upto("enriched", self.last_batch())
        return with_audit(rows, self.run_log().select("batch_no", "run_ts")).select(*ENRICHED_COLUMNS)

    def date_dim(self, batch_no: int | None = None) -> DataFrame:
        b = self.last_batch() if batch_no is None else batch_no
        return self.spark.read.parquet(self._part_dir("date_dim", b))

    def store_dim(self, batch_no: int | None = None) -> DataFrame:
        b = self.last_batch() if batch_no is None else batch_no
        return self.spark.read.parquet(self._part_dir("store_dim", b))

    def _history_parts(self) -> DataFrame:
        return self._read_upto("history", self.last_batch())

    @staticmethod
    def _versions(parts: DataFrame) -> DataFrame:
        """Stored versions with the columns that follow from their key and start."""
        start = F.col("valid_from")
        scd_id = F.md5(F.concat(
            business_key(*FACT_KEY), F.lit("|"), F.date_format(start, "yyyy-MM-dd HH:mm:ss.SSSSSS")))
        return parts.withColumns({"insert_dts": start, "update_dts": start, "scd_id": scd_id})

    def _state(self, batch_no: int) -> tuple[int, Column, bool]:
        """Where the versions open after ``batch_no`` are stored: the batch they start from, which rows since
        then they are, and whether later refreshes closed some of them apart from these rows."""
        run = next(r for r in self._run_records() if r["batch_no"] == batch_no)
        base = run["state_from"]
        still = F.col("closed_by").isNull() | (F.col("closed_by") > batch_no)
        rows = F.col("batch_no").between(base, batch_no) & (F.col("part") == "open") & still & (
            (F.col("batch_no") == base) | self._opened())
        return base, rows, run["applied_from"] > base

    def open_versions(self, batch_no: int | None = None) -> DataFrame:
        """Versions current right after ``batch_no`` ran (default: the latest batch)."""
        b = self.last_batch() if batch_no is None else batch_no
        base, rows, closed_apart = self._state(b)
        history = self._read_table("history")
        opened = self._versions(history.where(rows)).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
        if closed_apart:
            closed = history.where((F.col("part") == "closed") & F.col("batch_no").between(base + 1, b))
            version = [*FACT_KEY, "valid_from"]
            opened = opened.join(closed.select(*version), version, "left_anti")
        return opened.select(*HISTORY_COLUMNS)

    def version_changes(self, batch_no: int) -> DataFrame:
        """The versions that ``batch_no`` opened and those it closed, with ``part`` open or closed."""
        run = next(r for r in self._run_records() if r["batch_no"] == batch_no)
        history = self._read_table("history")
        own = history.where(F.col("batch_no") == batch_no)
        opened = own.where(self._opened()).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
        # Batches applied together note an end on the version itself.
        noted = history.where(F.col("batch_no").between(run["applied_from"], batch_no) & self._opened()
                              & (F.col("closed_by") == batch_no)).withColumn("part", F.lit("closed"))
        rows = opened.unionByName(own.where(F.col("part") == "closed")).unionByName(noted)
        return self._versions(rows).select("part", *HISTORY_COLUMNS)

    def open_by_batch(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Open versions after every completed batch, or only after ``batches``, tagged with that ``batch_no``.

        A version is open after the batches that ran from its start until before its end.
        """
        wanted = None if batches is None else set(batches)
        start, end = F.col("valid_from"), F.col("valid_to")
        lived = [F.when((start <= ts_literal(ts)) & (end.isNull() | (end > ts_literal(ts))), F.lit(b).cast("bigint"))
                 for b, ts in self.completed() if wanted is None or b in wanted]
        versions = self.history().select(F.explode(F.array(*lived).cast("array<bigint>")).alias("batch_no"), *HISTORY_COLUMNS)
        return versions.where(F.col("batch_no").isNotNull()).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))

    def history(self) -> DataFrame:
        """Every version: those closed by some batch, plus the open ones."""
        last = self.last_batch()
        ended = (F.col("part") == "closed") | (self._opened() & F.col("closed_by").isNotNull())
        _, open_rows, closed_apart = self._state(last)
        parts = self._history_parts()
        if not closed_apart:
            return self._versions(parts.where(ended | open_rows)).select(*HISTORY_COLUMNS)
        return self._versions(parts.where(ended)).select(*HISTORY_COLUMNS).union(self.open_versions())

    def changes(self) -> DataFrame:
        """Each key's status per batch: new, changed, same, absent or skipped.

        Stored are the keys that a batch reports; absent are those open before it but not reported.
        """
        stored = self._history_parts().where((F.col("part") == "status") | self._opened()).select(
            "batch_no", *FACT_KEY, "status")
        done = [b for b, _ in self.completed()]
        if len(done) < 2:
            return stored
        after = F.create_map(*[F.lit(b).cast("bigint") for pair in zip(done, done[1:]) for b in pair])
        before = self.open_by_batch().where(F.col("batch_no") < done[-1]).select(
            after[F.col("batch_no")].alias("batch_no"), *FACT_KEY)
        absent = before.join(stored, ["batch_no", *FACT_KEY], "left_anti")
        return stored.union(absent.select("batch_no", *FACT_KEY, F.lit("absent").alias("status")))

    def quarantine(self) -> DataFrame:
        return self._read_upto("quarantine", self.last_batch())

    def versions(self, name: str | None = "sales_versions") -> DataFrame:
        """The history as versions with start and end instants; open ones end in year 9999.

        Published as a temporary view under ``name`` (no copy is stored).
        """
        h = self.history()
        df = h.select(
            *FACT_KEY, *TRACKED, "insert_dts", "update_dts",
            F.col("valid_from").alias("vrsn_start_date"),
            F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("timestamp_ntz")).alias(
                "vrsn_end_date"
            ),
        ).select(*VERSION_VIEW_COLUMNS)
        return publish_view(df, name) if name else df

    def epoch_at(self, at: dt.datetime) -> int | None:
        """The last completed batch whose run instant is at or before ``at``."""
        epoch = None
        for b, ts in self.completed():
            if ts <= at:
                epoch = b
        return epoch

    def facts_at(self, at: dt.datetime) -> DataFrame:
        """Versions current at instant ``at`` (``start <= at < end``).

        Versions only change at run instants, so these are exactly the open versions after
        the last batch run at or before ``at``.
        """
        epoch = self.epoch_at(at)
        if epoch is None:
            return self.open_versions().where(F.lit(False))
        return self.open_versions(epoch)
