"""Listing and reading a landing folder of text captures written by the test."""

from __future__ import annotations

import os

from tracefold.sources.landing import list_landing, read_landing_lines, validate_traces


def test_list_and_read_landing_folder(spark, scratch):
    # Capture files made up for the test: CRLF lines, a space and a plus in names,
    # an empty file, a blank last line.
    files = {
        "201903100000_f00041 (copy).txt": "a\tb\r\nc\td\r\n",
        "201903101400_e+48.dump.txt": "x\ny\n\nz\n",
        "201903141400_z00000.txt": "",
        "201903150000_a.txt": "".join(f"{i}\n" for i in range(1000)),
    }
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    listing = {r["file_name"]: r["size_bytes"] for r in list_landing(spark, folder).collect()}
    assert listing == {n: len(t) for n, t in files.items()}
    lines = read_landing_lines(spark, folder)
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    want = sorted((n, i + 1, line) for n, t in files.items() for i, line in enumerate(t.split("\n")[:-1]))
    assert got == want
    verdicts = {r["trace_id"]: r["verdict"] for r in validate_traces(list_landing(spark, folder), lines).collect()}
    assert verdicts["201903141400_z00000.txt"] == "empty"
    assert verdicts["201903100000_f00041 (copy).txt"] == "malformed"


def test_numbering_across_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    with open(os.path.join(folder, "201903150000_big.txt"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(20000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_landing_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["line"]) for r in rows) == [(i + 1, f"line {i}") for i in range(20000)]
