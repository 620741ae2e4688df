"""A shared copy keeps every row and which hosts share a network, and gives away neither key nor addresses."""

from __future__ import annotations

import random

from golden import golden_rows, packets_df
from tracefold.operators.models import taxonomy_scores
from tracefold.plans.anonymize import anonymize_packets, pseudonym
from tracefold.session import join_path
from tracefold.sources import store


def shared_bits(a: int, b: int) -> int:
    return 32 - (a ^ b).bit_length()


def test_pseudonyms_share_as_many_bits_as_addresses(spark):
    draw = random.Random(4)
    addresses = [draw.getrandbits(32) for _ in range(60)]
    addresses += [a ^ (1 << draw.randrange(32)) for a in addresses] + [0, 2**32 - 1]
    table = spark.createDataFrame([(a,) for a in addresses], "address long")
    rows = table.select("address", pseudonym("address", "k1").alias("one"), pseudonym("address", "k2").alias("two")).collect()
    assert all(shared_bits(r[0], s[0]) == shared_bits(r[i], s[i]) for r in rows for s in rows for i in (1, 2))
    assert sum(r["one"] == r["two"] for r in rows) < 3 and sum(r["one"] == r["address"] for r in rows) < 3


def test_the_copy_keeps_all_rows(spark, scratch):
    rows = [*golden_rows("201903040000.txt"), golden_rows("201903040000.txt")[0]]
    rows += [(*rows[0][:-2], None, " 10.0.0.1 ,x,10.0.0.2"), (*rows[0][:-2], "", "300.1.1.1")]
    target = join_path(scratch, "shared")
    found = {r["address"]: r for r in anonymize_packets(packets_df(spark, rows), target, join_path(scratch, "private"), "k").collect()}

    def dotted(token):
        parts = token.strip().split(".")
        if len(parts) != 4 or any(int(p) > 255 for p in parts):
            return ""
        value = found[int.from_bytes(map(int, parts))]["pseudonym"]
        return ".".join(map(str, value.to_bytes(4)))

    def replaced(cell):
        return None if cell is None else ",".join(map(dotted, cell.split(",")))

    expected = [(*r[:-2], replaced(r[-2]), replaced(r[-1])) for r in rows]
    assert sorted(map(tuple, store.read_store(spark, target).collect()), key=str) == sorted(expected, key=str)
    tokens = [t for r in expected for c in r[-2:] if c for t in c.split(",") if t]
    assert sum(r["uses"] for r in found.values()) == len(tokens)


def test_packets_move_only_to_their_writers(spark, scratch, monkeypatch, capsys):
    monkeypatch.setattr(store, "write_packets", lambda packets, target: packets.explain())
    anonymize_packets(packets_df(spark, golden_rows("201903040000.txt")), join_path(scratch, "shared"), join_path(scratch, "private"), "k")
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Join" not in plan and "Exchange" not in plan


def test_taxonomy_scores(spark):
    rows = [("a", "a", True)] * 3 + [("b", "a", True), ("b", "b", True), ("c", "a", True), ("c", "c", False)]
    scores = taxonomy_scores(spark.createDataFrame(rows, "taxonomy string, predicted string, held_out boolean"))
    assert round(scores["accuracy"], 6) == round(4 / 6, 6) and round(scores["macro_f1"], 6) == round((0.75 + 2 / 3 + 0) / 3, 6)
