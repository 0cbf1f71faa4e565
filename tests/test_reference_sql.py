"""Every query with an exact answer equals its independent SQL statement.

Runs on the small scale and on the odd tables (NULLs, repeated rows and repeated keys), under a
session zone that is neither UTC nor the plays' zone, since no result may depend on it.
"""

import pytest

from frames import assert_same_rows
from playstats.plans import queries, reference_sql

BATCH = [n for n in reference_sql.NAMES if not n.startswith("stream_")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_sql(spark, session_zone, data_dir, folder, name):
    session_zone("America/New_York")
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(queries, name)(spark, root), reference_sql.statement(name), root)
