"""The one-pass load equals loading the runs one after another, on generated histories."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from playstats import schemas
from playstats.operators import loading

BASE = dt.datetime(2024, 1, 1, 8, 4, tzinfo=dt.timezone.utc)

# A run is a list of epochs (None for a now-playing entry), drawn from a small range so that
# ties with the mark, late plays and repeated plays are common.
runs_strategy = st.lists(
    st.lists(st.one_of(st.none(), st.integers(1000, 1060)), min_size=0, max_size=8),
    min_size=1,
    max_size=8,
)


def sequential_load(runs, prior):
    """Load run by run, reading the mark from the table before each run."""
    table = []
    for run in runs:
        stored = [t for t in table] + ([prior] if prior is not None else [])
        mark = max(stored) if stored else None
        table += [t for t in run if t is not None and (mark is None or t > mark)]
    return sorted(table)


@settings(max_examples=12, deadline=None)
@given(runs_strategy, st.one_of(st.none(), st.integers(995, 1065)))
def test_one_pass_equals_run_by_run(spark, runs, prior):
    rows = [
        (i, BASE + dt.timedelta(days=i), f"t{j}", ("", "A"), ("", "B"),
         None if t is None else (str(t), "s"), "u")
        for i, run in enumerate(runs)
        for j, t in enumerate(run)
    ]
    records = spark.createDataFrame(rows, schemas.LANDED_TRACK)
    got = sorted(r["played_at_ts"] for r in loading.loaded_records(records, prior).collect())
    assert got == sequential_load(runs, prior)
