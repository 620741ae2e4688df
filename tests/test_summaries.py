"""Stored summaries: periods equal a direct count, and an update recounts only what changed."""

from __future__ import annotations

import os
import time

import pytest

from golden import golden_rows, packets_df
from oracle import compare
from tracefold.operators import periods
from tracefold.plans import summaries
from tracefold.session import join_path
from tracefold.sources import store
from tracefold.sources.tables import packets as read_packets


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_match_reference_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    frequencies = periods.trace_frequencies(read_packets(spark, path))
    assert not compare(periods.period_profiles(frequencies), path, periods.PERIOD_PROFILES_SQL)


def test_only_new_and_replaced_traces_are_recounted(spark, scratch):
    packets, counts = join_path(scratch, "packets"), join_path(scratch, "frequencies")
    traces = ["201903040000.txt", "201903050000.txt", "2019-bad day"]
    store.write_packets(packets_df(spark, [r for t in traces for r in golden_rows(t)]), packets)

    def frames():
        rows = periods.period_profiles(summaries.update_frequencies(spark, packets, counts)).where("field = 'frame_len'")
        return {(r["period"], r["start_day"]): (r["traces"], r["n"]) for r in rows.collect()}

    days = {("day", "20190304"): (1, 10), ("day", "20190305"): (1, 10), ("day", "2019-bad"): (1, 10)}
    assert frames() == days | {("week", "20190304"): (2, 20)}
    assert summaries.stale_traces(spark, packets, counts).isEmpty()
    time.sleep(0.01)
    store.write_packets(packets_df(spark, golden_rows(traces[1])[:4] + golden_rows("201903100000.txt")), packets)
    stale = summaries.stale_traces(spark, packets, counts).collect()
    assert sorted(r["trace_id"] for r in stale) == [traces[1], "201903100000.txt"]
    assert frames() == days | {("day", "20190305"): (1, 4), ("day", "20190310"): (1, 10), ("week", "20190304"): (3, 24)}


def test_contacts_of_seven_days(spark, scratch):
    base = golden_rows("201903040000.txt")[0]

    def rows(day, source, targets):
        return [(f"{day}0000.txt", day, *base[2:-2], source, f"10.{t >> 8}.{t & 255}.1") for t in targets]

    made_up = (rows("20190304", "192.0.2.1", range(1500)) + rows("20190306", "192.0.2.1", range(1000, 3000)) * 2
               + rows("20190310", "192.0.2.2", range(3)) + rows("20190312", "192.0.2.2", [1]))
    packets = join_path(scratch, "packets")
    store.write_packets(packets_df(spark, made_up), packets)
    for _ in range(2):
        contacts = summaries.update_contacts(spark, packets, join_path(scratch, "contacts"))
        found = periods.rolling_contact_counts(contacts, store.stored_traces(spark, packets).select("trace_day")).collect()
        got = {(r["trace_day"], r["source"] & 255): (r["active_days"], r["contacts_est"]) for r in found}
        expected = {("20190304", 1): (1, 1500), ("20190306", 1): (2, 3000), ("20190310", 1): (2, 3000), ("20190312", 1): (1, 2000),
                    ("20190310", 2): (1, 3), ("20190312", 2): (2, 3)}
        assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
        assert all(abs(got[k][1] - n) <= max(1, 0.1 * n) for k, (_, n) in expected.items())
