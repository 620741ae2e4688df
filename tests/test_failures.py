"""One capture or trace that fails leaves all others finished, and a restart tries it again."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from golden import GOLDEN_LINES, golden_rows, packets_df
from tracefold.plans import ingest
from tracefold.plans.extract import ExtractPaths, run_extract
from tracefold.plans.folder import FolderPaths, load_folder
from tracefold.plans.ingest import IngestPaths, run_ingest
from tracefold.plans.refresh import refresh_reexports
from tracefold.session import join_path
from tracefold.sources import store

GOOD = GOLDEN_LINES.replace("|", "\t").splitlines()
TRACES = [f"20170101{h:02d}00.txt" for h in range(6)]


def table(spark, files):
    lines = [(name, i, line) for name, ls in files.items() for i, line in enumerate(ls, 1)]
    listing = [(name, 1) for name in files]
    return (spark.createDataFrame(listing, "file_name string, size_bytes long").withColumn("modified_at", F.current_timestamp()),
            spark.createDataFrame(lines, "file_name string, line_no long, line string"))


def statuses(spark, ledger, run_id, stage):
    rows = store.read_ledger(spark, ledger).where((F.col("run_id") == run_id) & (F.col("stage") == stage)).collect()
    return sorted((r["trace_id"], r["status"]) for r in rows)


def test_a_damaged_trace_does_not_stop_extraction(spark, scratch):
    paths = ExtractPaths(*(join_path(scratch, p) for p in ("packets", "features", "ledger", "state")))
    store.write_packets(packets_df(spark, [r for t in TRACES for r in golden_rows(t)]), paths.store)
    # The stored file of one trace is overwritten with text made up for the test.
    folder = os.path.join(paths.store, "trace_day=20170101", f"trace_id={TRACES[2]}")
    [part] = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    shutil.copy(os.path.join(folder, part), os.path.join(scratch, "whole"))
    os.remove(os.path.join(folder, f".{part}.crc"))
    with open(os.path.join(folder, part), "wb") as f:
        f.write(b"not a table")
    out = {r["trace_id"]: r["status"] for r in run_extract(spark, paths, "x").collect()}
    assert out == {t: "failed" if t == TRACES[2] else "ok" for t in TRACES}
    assert store.read_features(spark, paths.features).count() == 5
    # Once the trace can be read again, a restart of the same run computes only that one.
    shutil.copy(os.path.join(scratch, "whole"), os.path.join(folder, part))
    assert {r["status"] for r in run_extract(spark, paths, "x").collect()} == {"ok"}
    logged = statuses(spark, paths.ledger, "x", "features")
    assert logged == sorted([(t, "ok") for t in TRACES] + [(TRACES[2], "failed")])
    assert store.read_features(spark, paths.features).where("num_pkts = 10").count() == 6


def test_a_capture_that_cannot_be_stored_does_not_stop_ingest(spark, scratch, monkeypatch):
    listing, lines = table(spark, dict.fromkeys(TRACES, GOOD))
    paths = IngestPaths(*(join_path(scratch, p) for p in ("packets", "ledger", "state")))
    parse = ingest.parsed_packets
    failing = F.when(F.col("trace_id") == TRACES[3], F.raise_error(F.lit("made up"))).otherwise(F.col("ip_src"))
    monkeypatch.setattr(ingest, "parsed_packets", lambda x: parse(x).withColumn("ip_src", failing.cast("string")))
    out = {r["trace_id"]: r["status"] for r in run_ingest(spark, listing, lines, paths, "i").collect()}
    assert out == {t: "failed" if t == TRACES[3] else "ok" for t in TRACES}
    monkeypatch.undo()
    assert {r["status"] for r in run_ingest(spark, listing, lines, paths, "i").collect()} == {"ok"}
    assert {r["count"] for r in store.read_store(spark, paths.store).groupBy("trace_id").count().collect()} == {10}
    assert statuses(spark, paths.ledger, "i", "ingest").count((TRACES[0], "ok")) == 1


def test_a_folder_of_text_files_becomes_features(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.mkdir(folder)
    files = {TRACES[0]: GOOD, "201701011400 (copy)+a%20.txt": GOOD[:4], "201701011415.txt": [*GOOD, "short line"],
             "201701011430.txt": [], "201701011445.txt._COPYING_": GOOD}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    # A file that is not what its name says, made up for the test.
    with open(os.path.join(folder, "201701011500.txt.gz"), "wb") as f:
        f.write(b"damaged")
    first, second = (FolderPaths(*(join_path(scratch, p) for p in ("packets", "features", "ledger", s))) for s in "ab")
    expected = {TRACES[0]: ("20170101", "ok", 10, 2274.0, 10), "201701011400 (copy)+a%20.txt": ("20170101", "ok", 4, 1748.0, 4),
                "201701011415.txt": ("20170101", "failed", 0, None, None), "201701011430.txt": ("20170101", "failed", 0, None, None),
                "201701011500.txt.gz": ("20170101", "failed", 0, None, None)}
    for paths, run_id in ((first, "f1"), (second, "f2")):
        assert {r[0]: tuple(r)[1:] for r in load_folder(spark, folder, paths, run_id, batch_size=3).collect()} == expected
    assert statuses(spark, first.ledger, "f1", "ingest") == sorted((name, row[1]) for name, row in expected.items())
    # The second run tries failed files again and loads nothing twice.
    assert {status for _, status in statuses(spark, first.ledger, "f2", "ingest")} == {"failed"}


def test_reexports_replace_packets_and_stale_features(spark, scratch):
    from tracefold.operators.features import trace_features

    paths = ExtractPaths(*(join_path(scratch, p) for p in ("packets", "features", "ledger", "state")))
    packets = packets_df(spark, [r for t in TRACES for r in golden_rows(t)])
    store.write_packets(packets, paths.store)
    store.write_features(trace_features(packets), paths.features)
    done = packets.select("trace_id").distinct().withColumn("status", F.lit("ok"))
    store.append_ledger(store.ledger_rows(done, "before", "features"), paths.ledger)
    listing, lines = table(spark, {TRACES[0]: GOOD[:3], TRACES[1]: GOOD[2:3] * 2, TRACES[2]: ["bad"], "201701012300.txt": GOOD,
                                   TRACES[3] + "._COPYING_": GOOD[:1]})
    # Stopped after the first trace, then started again.
    refresh_reexports(spark, listing, lines, paths, "r", batch_size=1, max_batches=1)
    for _ in range(2):
        out = sorted(map(tuple, refresh_reexports(spark, listing, lines, paths, "r", batch_size=1).collect()))
        assert out == [(TRACES[0], 3, 1, 1662.0, 3), (TRACES[1], 2, 1, 3028.0, 2)]
    assert statuses(spark, paths.ledger, "r", "features") == [(TRACES[0], "ok"), (TRACES[1], "ok")]
    kept = {r["trace_id"]: r["num_pkts"] for r in store.read_features(spark, paths.features).collect()}
    assert kept == {t: {TRACES[0]: 3, TRACES[1]: 2}.get(t, 10) for t in TRACES}
    assert store.read_store(spark, paths.store).where("trace_id = '201701012300.txt'").isEmpty()
