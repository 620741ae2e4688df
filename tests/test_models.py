"""Models on small traces built by the test: shapes, ranges and an obvious outlier."""

from __future__ import annotations

import random

from golden import golden_rows, packets_df
from tracefold.operators.models import feature_outlier_model, trace_anomaly_classifier, trace_clusters


def flood_rows(trace: str, n: int = 60) -> list[tuple]:
    # Made-up SYN flood: many attempts from one source to one destination and port.
    rows = []
    for i in range(n):
        cells = ["1.%d" % i, "60", "6", "40", "64", "4", "80", str(1024 + i), "0x0002",
                 "0", "0", "0", "0", "0", "0", "1", "0", "0", "1024", "", "", "100.66.13.207", "198.18.0.9"]
        rows.append((trace, trace[:8], *cells))
    return rows


def varied(trace: str, seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = golden_rows(trace)
    return [r for r in rows if rnd.random() < 0.9] or rows


def test_models_score_every_trace(spark):
    rows = []
    for i in range(8):
        rows += varied(f"2019030{i + 1}1400_n{i}.txt", i)
    rows += flood_rows("201903091400_f.txt")
    rows += varied("201904201400_n8.txt", 8)
    rows += varied("201904211400_n9.txt", 9)
    p = packets_df(spark, rows)
    clusters = trace_clusters(p, k=3).collect()
    assert len(clusters) == 11 and all(0 <= r["cluster"] < 3 for r in clusters)
    out = {r["trace_id"]: r for r in feature_outlier_model(p, share=0.1).collect()}
    assert max(out, key=lambda t: out[t]["score"]) == "201903091400_f.txt"
    assert out["201903091400_f.txt"]["outlier"]
    labels = spark.createDataFrame(
        [(1, "201903091400_f.txt", "anomalous", "syn_flood"), (3, "201903011400_n0.txt", "notice", "unknown")],
        "anomaly_id long, trace_id string, label string, taxonomy string")
    scores = {r["trace_id"]: r for r in trace_anomaly_classifier(p, labels).collect()}
    assert len(scores) == 11 and all(0.0 <= r["score"] <= 1.0 for r in scores.values())
    assert scores["201904211400_n9.txt"]["held_out"] and not scores["201903091400_f.txt"]["held_out"]
    assert scores["201903091400_f.txt"]["label"] == 1 and scores["201903011400_n0.txt"]["label"] == 0
    assert scores["201903091400_f.txt"]["score"] == max(r["score"] for r in scores.values())
