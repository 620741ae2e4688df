"""Writing jobs on small landing folders built by the test, run twice and restarted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from golden import GOLDEN_LINES, golden_rows, packets_df
from tracefold.operators.features import trace_features
from tracefold.plans.batches import run_batches
from tracefold.plans.extract import ExtractPaths, extract_progress, run_extract
from tracefold.plans.ingest import IngestPaths, ingested_rows, run_ingest, upsert_packets
from tracefold.plans.nightly import provision_feature_days
from tracefold.session import join_path
from tracefold.sources import store
from tracefold.sources.landing import parsed_packets

GOOD = [line.replace("|", "\t") for line in GOLDEN_LINES.splitlines()]
T0 = dt.datetime(2017, 1, 1, 15, 0, tzinfo=dt.timezone.utc)

# A landing folder made up for the test: good, ragged, empty, blank-line and
# partial captures, names with spaces and suffixes, and a re-export.
FILES = {
    "201701011400.txt": GOOD,
    "201701011415 (copy).txt": GOOD[:4],
    "201701011400.data": GOOD[2:],
    "201701011430_bad.txt": [GOOD[0], "\t".join(["x"] * 22), "\t".join(["x"] * 24)],
    "201701011445_empty.txt": [],
    "201701011445_blank.txt": [GOOD[0], ""],
    "201701011500.txt._COPYING_": GOOD[:2],
    "201612310000.txt": GOOD[:5],   # already stored: a re-export with other content
}


def landing(spark, files=FILES):
    listing = spark.createDataFrame(
        [(name, sum(len(x) + 1 for x in lines), T0) for name, lines in files.items()],
        "file_name string, size_bytes long, modified_at timestamp")
    lines = spark.createDataFrame(
        [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)],
        "file_name string, line_no long, line string")
    return listing, lines


def seeded(spark, root):
    store_path, ledger_path = join_path(root, "packets"), join_path(root, "ledger")
    store.write_packets(packets_df(spark, golden_rows("201612310000.txt")[:3]), store_path)
    return store_path, ledger_path


def stored_counts(spark, store_path):
    rows = store.read_store(spark, store_path).groupBy("trace_id").count().collect()
    return {r[0]: r[1] for r in rows}


def test_ingest_statuses_and_rerun(spark, scratch):
    store_path, ledger_path = seeded(spark, scratch)
    listing, lines = landing(spark)
    out = run_ingest(spark, listing, lines, IngestPaths(store_path, ledger_path, join_path(scratch, "s1")), "r1")
    got = {r["trace_id"]: (r["trace_day"], r["status"], r["lines"]) for r in out.collect()}
    assert got == {
        "201701011400.txt": ("20170101", "ok", 10),
        "201701011415 (copy).txt": ("20170101", "ok", 4),
        "201701011400.data": ("20170101", "ok", 8),
        "201701011430_bad.txt": ("20170101", "failed", 3),
        "201701011445_empty.txt": ("20170101", "failed", 0),
        "201701011445_blank.txt": ("20170101", "failed", 2),
    }
    counts = stored_counts(spark, store_path)
    assert counts == {"201612310000.txt": 3, "201701011400.txt": 10, "201701011415 (copy).txt": 4,
                      "201701011400.data": 8}
    # Stored cells are the exact strings of the lines.
    back = store.read_store(spark, store_path).where(F.col("trace_id") == "201701011400.txt")
    assert sorted(tuple(r)[2:] for r in back.collect()) == sorted(tuple(line.split("\t")) for line in GOOD)
    ledger = store.read_ledger(spark, ledger_path)
    assert ledger.where("run_id = 'r1'").count() == 6
    # A second run loads nothing twice.
    run_ingest(spark, listing, lines, IngestPaths(store_path, ledger_path, join_path(scratch, "s2")), "r2").collect()
    assert stored_counts(spark, store_path) == counts


def test_ingest_restart_replaces_debris(spark, scratch):
    store_path, ledger_path = seeded(spark, scratch)
    listing, lines = landing(spark)
    paths = IngestPaths(store_path, ledger_path, join_path(scratch, "state"))
    run_ingest(spark, listing, lines, paths, "r1", batch_size=1, max_batches=1)
    # Debris of a crash: one capture written twice over in part, one half written.
    half = lines.where((F.col("file_name") == "201701011415 (copy).txt") & (F.col("line_no") <= 2))
    store.write_packets(parsed_packets(half), store_path)
    run_ingest(spark, listing, lines, paths, "r1", batch_size=1)
    rows = {r["trace_id"]: r["rows"] for r in ingested_rows(spark, paths).collect()}
    assert rows == {"201701011400.txt": 10, "201701011415 (copy).txt": 4, "201701011400.data": 8}
    logged = store.read_ledger(spark, ledger_path).where("run_id = 'r1'").groupBy("trace_id").count().collect()
    assert all(r[1] == 1 for r in logged) and len(logged) == 6


def test_upsert_replaces_reexports_only(spark, scratch):
    store_path, ledger_path = seeded(spark, scratch)
    store.write_packets(packets_df(spark, golden_rows("201601010000.txt")), store_path)
    listing, lines = landing(spark)
    out = {r["trace_id"]: (r["rows"], r["source"]) for r in
           upsert_packets(spark, listing, lines, IngestPaths(store_path, ledger_path, join_path(scratch, "s")), "u").collect()}
    assert out["201612310000.txt"] == (5, "landing")
    assert out["201601010000.txt"] == (10, "store")
    assert "201701011430_bad.txt" not in out


def test_extract_once_and_restart(spark, scratch):
    store_path, ledger_path = seeded(spark, scratch)
    store.write_packets(packets_df(spark, golden_rows("201701011400") + golden_rows("201701011415")), store_path)
    feats = join_path(scratch, "features")
    paths = ExtractPaths(store_path, feats, ledger_path, join_path(scratch, "e1"))
    run_extract(spark, paths, "x1", batch_size=1, max_batches=1)
    # Debris: the next trace's row written but not logged.
    store.write_features(trace_features(store.read_store(spark, store_path).where("trace_id = '201701011400'")), feats)
    out = run_extract(spark, paths, "x1", batch_size=1)
    assert [(r["trace_id"], r["status"], r["position"]) for r in out.orderBy("position").collect()] == [
        ("201612310000.txt", "ok", 1), ("201701011400", "ok", 2), ("201701011415", "ok", 3)]
    prog = {r["trace_id"]: (r["feature_rows"], r["done"]) for r in extract_progress(spark, paths).collect()}
    assert prog == {t: (1, True) for t in ("201612310000.txt", "201701011400", "201701011415")}
    # Nothing is left for a second run, and rows are not duplicated.
    again = run_extract(spark, ExtractPaths(store_path, feats, ledger_path, join_path(scratch, "e2")), "x2")
    assert again.count() == 0
    assert store.read_features(spark, feats).count() == 3
    row = store.read_features(spark, feats).where("trace_id = '201701011400'").collect()[0]
    assert row["trace_day"] == "20170101" and row["vol"] == 2274 and row["num_pkts"] == 10


def test_provision_leaves_existing_days(spark, scratch):
    store_path, _ = seeded(spark, scratch)
    feats = join_path(scratch, "features")
    store.write_features(trace_features(store.read_store(spark, store_path)), feats)
    listing, _ = landing(spark)
    days = {r["trace_day"]: (r["traces"], r["stored"]) for r in
            provision_feature_days(spark, listing, store.read_store(spark, store_path), feats).collect()}
    assert days["20161231"] == (1, 1) and days["20170101"][1] == 0
    assert store.read_features(spark, feats).count() == 1
    assert store.path_exists(spark, join_path(feats, "trace_day=20170101"))


def test_a_long_run_needs_few_batches_however_small_the_first(spark):
    todo = spark.range(1, 101).select(F.col("id").cast("int").alias("position"))

    def worked(**limits):
        parts = []
        run_batches(todo, lambda part: parts.append([r["position"] for r in part.orderBy("position").collect()]), None, **limits)
        return parts

    parts = worked(batch_size=1)
    assert sum(parts, []) == list(range(1, 101))
    assert [len(part) for part in parts] == [1, 2, 4, 8, 16, 32, 37]
    assert worked(batch_size=3, max_batches=2) == [[1, 2, 3], [4, 5, 6]]


def test_extraction_from_single_traces_on_writes_ever_more_at_once(spark, scratch, monkeypatch):
    store_path, ledger_path = join_path(scratch, "packets"), join_path(scratch, "ledger")
    traces = [f"20170101140{i}" for i in range(4)]
    store.write_packets(packets_df(spark, [row for trace in traces for row in golden_rows(trace)]), store_path)
    written, write = [], store.write_features
    monkeypatch.setattr(store, "write_features", lambda rows, path: (written.append(rows.count()), write(rows, path)))
    paths = ExtractPaths(store_path, join_path(scratch, "features"), ledger_path, join_path(scratch, "state"))
    out = run_extract(spark, paths, "x", batch_size=1)
    assert written == [1, 2, 1]
    assert sorted((r["trace_id"], r["status"]) for r in out.collect()) == [(trace, "ok") for trace in traces]


def test_extraction_lists_the_store_once_however_many_batches(spark, scratch, monkeypatch):
    store_path, ledger_path = join_path(scratch, "packets"), join_path(scratch, "ledger")
    traces = [f"20170101140{i}" for i in range(4)]
    store.write_packets(packets_df(spark, [row for trace in traces for row in golden_rows(trace)]), store_path)
    listed, read = [], store.read_store
    monkeypatch.setattr(store, "read_store", lambda session, path: (listed.append(path), read(session, path))[1])
    paths = ExtractPaths(store_path, join_path(scratch, "features"), ledger_path, join_path(scratch, "state"))
    assert run_extract(spark, paths, "x", batch_size=1).where("status = 'ok'").count() == 4
    assert listed == [store_path]


def test_feature_files_are_written_by_several_tasks(spark, scratch):
    features = join_path(scratch, "features")
    store.write_features(trace_features(packets_df(spark, [row for i in range(8) for row in golden_rows(f"20170101140{i}")])), features)
    files = store.read_features(spark, features).select(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1).alias("task"))
    assert files.count() == 8 and files.distinct().count() > 1
