"""Physical plans: one scan, no Python evaluation, pruning reaches the files."""

from __future__ import annotations

import os

from golden import golden_rows, packets_df
from tracefold import queries as Q
from tracefold.session import join_path
from tracefold.sources import store
from tracefold.sources.tables import read_packets, scan_day_range


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trace_features_scans_once_without_python(spark, data_dir):
    df = Q.trace_features(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert text.count("FileScan parquet") == 1, text
    assert "Python" not in text


def test_day_range_prunes_partitions(spark, scratch):
    path = join_path(scratch, "store")
    rows = golden_rows("201903100000.txt") + golden_rows("201903120000.txt") + golden_rows("201903200000.txt")
    store.write_packets(packets_df(spark, rows), path)
    df = scan_day_range(read_packets(spark, path))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(trace_day" in text
    assert {r["trace_id"] for r in df.collect()} == {"201903120000.txt"}
