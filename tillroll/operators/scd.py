"""Change tracking: keyed overwrite (SCD1) and fully versioned history (SCD2).

Both compute the next state as a DataFrame from the previous state and what landed since. Nothing is
updated in place; callers write the result to a new location and read it back for the next run, which
also keeps plans from growing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUSES = ("new", "changed", "same", "absent", "skipped")


def _all(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def differs(a: Column, b: Column, fields: Sequence[str]) -> Column:
    """True when any field of structs ``a`` and ``b`` differs, NULL versus value included."""
    return _any([~a[f].eqNullSafe(b[f]) for f in fields])


def scd1_upsert(
    prev: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    run_ts: Column,
) -> DataFrame:
    """Overwrite matching keys (NULLs included), insert new keys, keep absent keys.

    Every key in the batch gets ``update_date = run_ts``, changed or not; ``insert_date`` is kept
    from the first time the key was seen. ``batch`` must hold each key once.
    """
    keys, values = list(keys), list(values)
    if prev is None:
        return batch.select(
            *keys, *values,
            run_ts.alias("insert_date"), run_ts.alias("update_date"),
        )
    old = prev.select(
        *keys, F.struct(*values).alias("_old"), "insert_date", "update_date",
        F.lit(True).alias("_in_prev"),
    )
    new = batch.select(*keys, F.struct(*values).alias("_new"), F.lit(True).alias("_in_batch"))
    j = old.join(new, keys, "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    in_prev = F.col("_in_prev").isNotNull()
    picked = F.when(in_batch, F.col("_new")).otherwise(F.col("_old"))
    return j.select(
        *keys,
        *[picked[v].alias(v) for v in values],
        F.when(in_prev, F.col("insert_date")).otherwise(run_ts).alias("insert_date"),
        F.when(in_batch, run_ts).otherwise(F.col("update_date")).alias("update_date"),
    )


def batch_facts(rows: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """One row per non-null key of a batch: the key's values and whether it must be skipped.

    Identical rows count once; a key whose rows differ in any compared column is ``skipped``.
    The check takes each column's least and greatest value and counts its NULLs, which Spark
    pre-aggregates map-side, so a key repeated many times never gathers its rows in one place.
    """
    keys, compared = list(keys), list(compared)
    keyed = rows.where(_all([F.col(k).isNotNull() for k in keys]))
    agg = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[f(c).alias(f"_{name}_{c}") for c in compared for name, f in (("lo", F.min), ("hi", F.max), ("n", F.count))],
    )
    differing = [
        (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | ~F.col(f"_n_{c}").isin(0, F.col("_rows")) for c in compared
    ]
    return agg.select(
        *keys, *[F.col(f"_lo_{c}").alias(c) for c in compared],
        F.coalesce(_any(differing), F.lit(False)).alias("skipped"),
    )


def scd2_steps(
    prev_open: DataFrame | None,
    facts: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    carried: Sequence[str],
    first: int,
) -> DataFrame:
    """Apply batches, in the order of their numbers, to the open versions of a history.

    ``prev_open`` holds the open versions (keys, tracked, carried, ``valid_from``) or is None before
    the first batch. ``facts`` comes from :func:`batch_facts` and also has each row's ``batch_no`` and
    ``run_ts``; ``first`` is the least batch number.

    Returns one DataFrame tagged by ``part`` and ``batch_no``:

    - ``open``: the versions each batch opens (status new or changed) and, under ``first``, all others
      that are open after it, with their key's status there. If a later one of these batches closes the
      version, ``closed_by`` is its number and ``valid_to`` its run instant,
    - ``closed``: the versions of ``prev_open`` that each batch closes (``valid_to`` is its run instant),
    - ``status``: each batch's keys that open no version there (status same or skipped).

    ``known`` tells whether the key had an open version before. All batches of a key are looked at
    together, so the rows are shuffled and sorted once however many batches there are, and a key's row in
    a batch is written once at most.
    """
    keys, tracked, values = list(keys), list(tracked), [*tracked, *carried]
    rows = facts.select(*keys, F.col("batch_no").cast("bigint"), F.col("run_ts").alias("valid_from"), *values, "skipped")
    if prev_open is not None:
        rows = prev_open.select(
            *keys, F.lit(None).cast("bigint").alias("batch_no"), "valid_from", *values, F.lit(False).alias("skipped"),
        ).unionByName(rows)
    # A key has one row per batch, after that of the version open before them (its batch is NULL).
    line = Window.partitionBy(*keys).orderBy("batch_no")
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    later = line.rowsBetween(1, Window.unboundedFollowing)
    held = F.last(F.when(~F.col("skipped"), F.struct(*tracked)), ignorenulls=True).over(earlier)
    rows = rows.withColumn("_held", held).withColumn(
        "status",
        F.when(F.col("batch_no").isNull(), F.lit(None).cast("string"))
        .when(F.col("skipped"), "skipped")
        .when(F.col("_held").isNull(), "new")
        .when(differs(F.struct(*tracked), F.col("_held"), tracked), "changed")
        .otherwise("same"),
    ).withColumn("known", F.col("_held").isNotNull()).drop("_held")
    change = F.when(F.col("status") == "changed", F.struct("batch_no", "valid_from"))
    rows = rows.withColumn("_end", F.first(change, ignorenulls=True).over(later))
    closed_by, valid_to = F.col("_end.batch_no").alias("closed_by"), F.col("_end.valid_from").alias("valid_to")
    if prev_open is None:
        return _stated(rows, keys, values, closed_by, valid_to)
    at_first = F.first(F.when(F.col("batch_no") == first, F.col("status")), ignorenulls=True).over(later)
    rows = rows.withColumn("_at_first", at_first)

    def part(name: str, cond: Column, batch_no: Column, status: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("part"), batch_no.cast("bigint").alias("batch_no"),
                                     status.alias("status")))

    ended = F.col("_end").isNotNull()
    parts = F.array(
        part("open", ~ended | (F.col("_end.batch_no") > first), F.lit(first), F.coalesce("_at_first", F.lit("absent"))),
        part("closed", ended, F.col("_end.batch_no"), F.lit("changed")),
    )
    before = F.when(F.col("batch_no").isNull(), parts).otherwise(
        F.array(part("", F.lit(True), F.col("batch_no"), F.col("status"))))
    rows = rows.select("*", F.explode(before).alias("_p")).where(F.col("_p").isNotNull()).withColumns(
        {"batch_no": F.col("_p.batch_no"), "status": F.col("_p.status")})
    return _stated(rows, keys, values, closed_by, valid_to, F.when(F.col("_p.part") != "", F.col("_p.part")))


def _stated(
    rows: DataFrame, keys: list[str], values: list[str], closed_by: Column, valid_to: Column,
    part: Column | None = None,
) -> DataFrame:
    """``rows`` as parts of a history: where ``part`` names none, a row opens a version or only has a status."""
    own = F.when(F.col("status").isin("new", "changed"), "open").otherwise("status")
    rows = rows.withColumn("part", own if part is None else F.coalesce(part, own))
    # Status rows carry only the key and the status.
    full = F.col("part") != "status"
    return rows.select(
        "batch_no", "part", "status", *keys, *[F.when(full, F.col(c)).alias(c) for c in [*values, "valid_from"]],
        F.when(F.col("part") == "open", closed_by).alias("closed_by"), F.when(full, valid_to).alias("valid_to"), "known",
    )


def scd2_step(
    prev_open: DataFrame | None,
    facts: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    carried: Sequence[str],
    run_ts: Column,
) -> DataFrame:
    """Apply one batch to the open versions of a history: :func:`scd2_steps` for a single batch.

    Here every key has a ``status`` row, also those that the batch opens a version for or doesn't report.
    """
    one = facts.withColumns({"batch_no": F.lit(1), "run_ts": run_ts})
    steps = scd2_steps(prev_open, one, keys, tracked, carried, 1).drop("batch_no", "closed_by", "known")
    told = steps.where((F.col("part") == "open") & F.col("status").isin("new", "changed", "absent"))
    blank = [F.lit(None).cast(kind).alias(c) for c, kind in steps.dtypes if c not in ("part", "status", *keys)]
    return steps.unionByName(told.select(F.lit("status").alias("part"), "status", *keys, *blank))
