"""Random batch sequences through the SCD2 step, checked against a plain Python model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators.scd import scd2_step
from tillroll.plans.warehouse import ts_literal

KEYS = ["k"]
TRACKED = ["v"]
CARRIED = ["c"]
SCHEMA = "k bigint, v bigint, c string, skipped boolean"

batch = st.dictionaries(
    st.integers(0, 4),
    st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from(["x", "y"]), st.booleans()),
    max_size=5,
)


def model(batches):
    """Expected versions (key, v, c, from, to) and statuses per batch."""
    open_, closed, statuses = {}, [], []
    for t, b in enumerate(batches):
        st_b = {}
        for k in set(b) | set(open_):
            if k in b and b[k][2]:
                st_b[k] = "skipped"
            elif k not in b:
                st_b[k] = "absent"
            elif k not in open_:
                st_b[k] = "new"
                open_[k] = (b[k][0], b[k][1], t)
            elif open_[k][0] != b[k][0]:
                st_b[k] = "changed"
                closed.append((k, open_[k][0], open_[k][1], open_[k][2], t))
                open_[k] = (b[k][0], b[k][1], t)
            else:
                st_b[k] = "same"
        statuses.append(st_b)
    versions = closed + [(k, v, c, f, None) for k, (v, c, f) in open_.items()]
    return sorted(versions, key=repr), statuses


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(batch, min_size=1, max_size=3))
def test_step_matches_model(spark, batches):
    instants = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(batches))]
    prev, closed, got_status = None, [], []
    for t, b in enumerate(batches):
        facts = spark.createDataFrame(
            [(k, v, c, s) for k, (v, c, s) in b.items()], SCHEMA
        )
        step = scd2_step(prev, facts, KEYS, TRACKED, CARRIED, ts_literal(instants[t]))
        rows = step.collect()
        got_status.append({r["k"]: r["status"] for r in rows if r["part"] == "status"})
        closed += [r for r in rows if r["part"] == "closed"]
        opened = [r for r in rows if r["part"] == "open"]
        prev = spark.createDataFrame(opened, step.schema).drop("part", "status") if opened else \
            spark.createDataFrame([], step.schema).drop("part", "status")
        keys = [r["k"] for r in opened]
        assert len(keys) == len(set(keys)), "one open version per key"
    index = {ts: i for i, ts in enumerate(instants)}
    got = sorted(
        [(r["k"], r["v"], r["c"], index[r["valid_from"]], index[r["valid_to"]]) for r in closed]
        + [(r["k"], r["v"], r["c"], index[r["valid_from"]], None) for r in prev.collect()],
        key=repr,
    )
    expected, statuses = model(batches)
    assert got == expected
    assert got_status == statuses


def test_reapplying_a_batch_adds_nothing(spark):
    facts = spark.createDataFrame([(1, 5, "x", False), (2, None, "y", False)], SCHEMA)
    first = scd2_step(None, facts, KEYS, TRACKED, CARRIED, ts_literal(dt.datetime(2024, 1, 1)))
    opened = first.where(F.col("part") == "open").drop("part", "status")
    again = scd2_step(opened, facts, KEYS, TRACKED, CARRIED, ts_literal(dt.datetime(2024, 2, 1)))
    parts = {(r["part"], r["status"]) for r in again.collect()}
    assert parts == {("open", "same"), ("status", "same")}
