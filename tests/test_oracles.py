"""Every query with a reference statement matches it on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from oracle import compare
from tracefold import queries as Q
from tracefold.oracles import ORACLE_SQL

# Queries whose function here takes (spark, folder); the writing jobs are checked elsewhere.
NAMES = sorted(n for n in ORACLE_SQL if hasattr(Q, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    problems = compare(getattr(Q, name)(spark, path), path, ORACLE_SQL[name])
    assert not problems, problems
