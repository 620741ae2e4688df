from __future__ import annotations

from pyspark.sql import functions as F

from tracefold.schema import PACKET_SCHEMA
from tracefold.sources import store


def test_a_large_trace_is_written_in_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "PIECE_ROWS", 100, raising=False)
    monkeypatch.setattr(store, "overwrite_partitions", kept := Kept())
    cells = {"trace_day": F.lit("20190301"), "trace_id": F.when(F.col("id") < 950, "20190301_large").otherwise("20190301_small"),
             "timestamp": F.col("id").cast("string")}
    rows = spark.range(1000).select(*[cells.get(c, F.lit(None).cast("string")).alias(c) for c in PACKET_SCHEMA.fieldNames()])
    store.write_packets(rows, f"{scratch}/packets")
    sizes = kept.df.groupBy("trace_id", *kept.pieces).count().collect()
    assert max(r["count"] for r in sizes) < 200
    assert sum(r["count"] for r in sizes) == 1000
    assert [r["count"] for r in sizes if r["trace_id"] == "20190301_small"] == [50]


def test_a_trace_stored_in_pieces_is_replaced_as_a_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "PIECE_ROWS", 10)
    cells = {"trace_day": F.lit("20190301"), "trace_id": F.lit("20190301_large"), "timestamp": F.col("id").cast("string")}
    for rows in (40, 30):
        packets = spark.range(rows).select(*[cells.get(c, F.lit(None).cast("string")).alias(c) for c in PACKET_SCHEMA.fieldNames()])
        store.write_packets(packets, f"{scratch}/packets")
    stored = store.read_store(spark, f"{scratch}/packets")
    assert sorted(int(r["timestamp"]) for r in stored.collect()) == list(range(30))


class Kept:
    """Takes the rows that would be written, and the column that deals them."""

    def __call__(self, df, path, *keys, piece=None):
        self.df, self.pieces = df, [piece] if piece else []
