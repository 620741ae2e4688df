from __future__ import annotations

import pytest

from tracefold.operators import profile

# Reports built on the table of decoded values.
DISTRIBUTIONS = [
    profile.field_entropy,
    profile.field_percentiles,
    profile.field_moments,
    profile.field_profile,
    profile.token_value_counts,
]


@pytest.mark.parametrize("report", DISTRIBUTIONS)
def test_decoded_values_stay_in_as_many_partitions_as_the_session_asks_for(golden, report, capsys):
    report(golden).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan
