"""Every query with a reference SQL statement returns the same rows as it.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys (``odd``) when it is present.
"""

from __future__ import annotations

import os

import pytest

from fieldwork import jobs
from fieldwork.sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_on
from tests.conftest import data_root

NAMES = sorted(oracle_queries())


def _roots():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.mark.parametrize("root", _roots(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, root):
    data_root()
    con = duckdb_on(root)
    result = getattr(jobs, name)(spark, root)
    assert_same_rows(result, con, oracle_queries()[name])
