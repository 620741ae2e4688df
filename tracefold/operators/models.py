"""Models over trace feature rows and labelled anomalies, with Spark MLlib.

Inputs are built by the DataFrame operators of this package (one feature row
per trace, one summary row per labelled anomaly); fitting and scoring run as
MLlib estimators and transformers, so training data never passes through the
driver. Feature rows are widened to numbers: NULL statistics (a field with no
tokens) become 0 plus an indicator, and counts are log-scaled.
"""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions.decode import is_syn
from tracefold.operators.anomalies import dedupe_anomaly_labels, matched_frames
from tracefold.operators.features import trace_features
from tracefold.schema import FEATURE_FIELDS
from tracefold.session import shared_dir

log = logging.getLogger(__name__)

ATTACK_TAXONOMIES = ("syn_flood", "port_scan", "net_scan_icmp", "dns_flood")
ATTACK_LABELS = ("anomalous", "suspicious")
HELD_OUT_FROM = "20190415"


def _is_count(name: str) -> bool:
    return name in ("vol", "num_pkts") or name.startswith("num_") or name.startswith("var_")


def feature_vector_columns(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric model inputs from feature rows: scalars, percentile items and NULL indicators."""
    cols: list[Column] = []
    names: list[str] = []
    for f in FEATURE_FIELDS:
        if f.name.startswith("percentiles_"):
            for i in (0, 6, 7, 8, 12):  # 1st, 25th, 50th, 75th and 99th percentiles
                n = f"{f.name}_{i}"
                cols.append(F.coalesce(F.get(F.col(f.name), i), F.lit(0.0)).alias(n))
                names.append(n)
            continue
        v = F.col(f.name).cast("double")
        value = F.log1p(F.greatest(v, F.lit(0.0))) if _is_count(f.name) else v
        cols.append(F.coalesce(value, F.lit(0.0)).alias(f.name))
        names.append(f.name)
        if f.name.startswith(("min_", "frac_most_used", "frac_tcp_flags")):
            cols.append(v.isNull().cast("double").alias(f"{f.name}_missing"))
            names.append(f"{f.name}_missing")
    return features.select("trace_id", "trace_day", *cols), names


def _assembled(features: DataFrame) -> tuple[DataFrame, Pipeline]:
    """Model inputs, written once to the checkpoint folder, and the scaling stages.

    Fitting passes over its input many times; the checkpoint makes each pass
    read one small row per trace instead of recomputing the feature plan.
    """
    wide, names = feature_vector_columns(features)
    shared_dir(features.sparkSession)
    wide = wide.checkpoint()
    prep = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True),
    ])
    return wide, prep


def trace_labels(labels: DataFrame) -> DataFrame:
    """(trace_id, label): 1 when the trace holds an attack-class anomaly."""
    attack = F.col("label").isin(*ATTACK_LABELS) & F.col("taxonomy").isin(*ATTACK_TAXONOMIES)
    return labels.groupBy("trace_id").agg(F.max(attack.cast("int")).alias("label"))


def trace_anomaly_classifier(packets: DataFrame, labels: DataFrame, held_out_from: str = HELD_OUT_FROM,
                             reg: float = 0.05) -> DataFrame:
    """(trace_id, label, held_out, score): attack likelihood from a trace's own traffic.

    A regularized logistic regression is fitted on traces captured before
    ``held_out_from`` only; every trace is then scored.
    """
    feats = trace_features(packets)
    wide, prep = _assembled(feats)
    data = (wide.join(trace_labels(labels), "trace_id", "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int"))
            .withColumn("held_out", F.col("trace_day") >= F.lit(held_out_from))
            .checkpoint())
    train = data.where(~F.col("held_out"))
    lr = LogisticRegression(featuresCol="x", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=200)
    model = Pipeline(stages=[*prep.getStages(), lr]).fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data).select("trace_id", "label", "held_out", vector_to_array("probability")[1].alias("score"))
    log.info("trace_anomaly_classifier: held-out area under the ROC curve %s", held_out_auc(scored))
    return scored


def held_out_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``score`` against ``label`` on held-out traces."""
    test = scored.where(F.col("held_out")).select(F.col("score").alias("rawPrediction"),
                                                    F.col("label").cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in test.groupBy("label").count().collect()}
    if counts.get(0.0, 0) == 0 or counts.get(1.0, 0) == 0:
        return None
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)


def trace_clusters(packets: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """(trace_id, trace_day, cluster, distance): k-means regimes of normalized feature rows.

    ``distance`` is the Euclidean distance to the cluster centre in standardized
    units, so traces far from every regime stand out inside their cluster.
    """
    feats = trace_features(packets)
    wide, prep = _assembled(feats)
    n = wide.count()
    model = Pipeline(stages=[*prep.getStages(),
                             KMeans(featuresCol="x", predictionCol="cluster", k=max(1, min(k, n)), seed=seed)]).fit(wide)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(wide)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    diff = F.zip_with(vector_to_array("x"), F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b))
    return out.select("trace_id", "trace_day", F.col("cluster").cast("int").alias("cluster"),
                      F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)).alias("distance"))


def feature_outlier_model(packets: DataFrame, share: float = 0.05, cap: float = 100.0) -> DataFrame:
    """(trace_id, trace_day, score, outlier): how far each trace's features lie from the typical trace.

    The model is a robust location and scale per model input, fitted over all
    traces: the median and the median absolute deviation (scaled by 1.4826;
    the standard deviation when that is 0), both from quantile sketches with
    rank error 1/10000. A trace's score is the root mean
    of its squared robust z-scores, each capped at ``cap`` so one broken field
    cannot dominate. The ``share`` of traces with the highest scores is
    flagged. Inputs with no spread carry no information and are skipped.
    """
    wide, names = feature_vector_columns(trace_features(packets))
    shared_dir(packets.sparkSession)
    wide = wide.checkpoint()
    long = wide.select("trace_id", "trace_day", F.inline(F.array(*[
        F.struct(F.lit(n).alias("input"), F.col(n).cast("double").alias("v")) for n in names])))
    # Medians from mergeable quantile sketches: one bounded summary per input, whatever the trace count.
    centre = long.groupBy("input").agg(F.percentile_approx("v", 0.5, 10000).alias("med"),
                                       F.stddev_pop("v").alias("sd"))
    dev = long.join(centre, "input")
    spread = dev.groupBy("input").agg(F.percentile_approx(F.abs(F.col("v") - F.col("med")), 0.5, 10000).alias("mad"))
    fitted = centre.join(spread, "input").select(
        "input", "med",
        F.when(F.col("mad") > 0, F.col("mad") * 1.4826).when(F.col("sd") > 0, F.col("sd")).alias("scale"))
    z2 = F.least(F.pow((F.col("v") - F.col("med")) / F.col("scale"), 2), F.lit(cap))
    scored = (long.join(fitted.where(F.col("scale").isNotNull()), "input")
              .groupBy("trace_id", "trace_day").agg(F.sqrt(F.avg(z2)).alias("score")))
    every = wide.select("trace_id", "trace_day").join(scored, ["trace_id", "trace_day"], "left").select(
        "trace_id", "trace_day", F.coalesce(F.col("score"), F.lit(0.0)).alias("score")).checkpoint()
    cut = every.approxQuantile("score", [1.0 - share], 0.0)
    threshold = cut[0] if cut else float("inf")
    return every.withColumn("outlier", F.col("score") >= F.lit(threshold))


def frame_profiles(frames: DataFrame) -> DataFrame:
    """One row per anomaly with the volume, protocols and spread of the frames it matches."""
    syn = F.coalesce(is_syn(F.col("w")), F.lit(False))
    return frames.groupBy("anomaly_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("b").alias("bytes"),
        F.avg(syn.cast("double")).alias("syn_share"),
        F.avg((F.col("proto") == 1).cast("double")).alias("icmp_share"),
        F.avg((F.col("proto") == 17).cast("double")).alias("udp_share"),
        F.avg((F.col("proto") == 6).cast("double")).alias("tcp_share"),
        F.avg(F.array_contains("dports", 53.0).cast("double")).alias("dns_share"),
        F.approx_count_distinct(F.get(F.col("dsts"), 0)).alias("dsts"),
        F.approx_count_distinct(F.get(F.col("dports"), 0)).alias("dports"),
        F.approx_count_distinct(F.get(F.col("srcs"), 0)).alias("srcs"),
    )


def anomaly_profiles(labels: DataFrame, packets: DataFrame) -> DataFrame:
    """One row per distinct labelled anomaly of a stored trace with traffic of its frames."""
    uniq = dedupe_anomaly_labels(labels)
    per = frame_profiles(matched_frames(uniq.drop("copies", "valid"), packets))
    stored = packets.select("trace_id").distinct()
    base = uniq.join(stored, "trace_id", "left_semi").select(
        "anomaly_id", "trace_id", "taxonomy", "detectors",
        (F.unix_seconds("t_end") - F.unix_seconds("t_start")).cast("double").alias("span"),
        F.col("src_ip").isNotNull().cast("double").alias("has_src"),
        F.col("dst_ip").isNotNull().cast("double").alias("has_dst"),
        F.col("src_port").isNotNull().cast("double").alias("has_sport"),
        F.col("dst_port").isNotNull().cast("double").alias("has_dport"),
        F.coalesce(F.col("dst_port").cast("double"), F.lit(-1.0)).alias("dport"),
    )
    return base.join(per, "anomaly_id", "left").fillna(0.0)


PROFILE_INPUTS = ("detectors", "span", "has_src", "has_dst", "has_sport", "has_dport", "dport", "frames",
                  "bytes", "syn_share", "icmp_share", "udp_share", "tcp_share", "dns_share", "dsts", "dports", "srcs")


def anomaly_taxonomy_classifier(labels: DataFrame, packets: DataFrame, held_out_from: str = HELD_OUT_FROM,
                                trees: int = 50, seed: int = 11) -> DataFrame:
    """(anomaly_id, trace_id, taxonomy, predicted, confidence, held_out) per labelled anomaly.

    A random forest learns the taxonomy from the traffic of the frames each
    anomaly matches; it is fitted on anomalies of traces captured before
    ``held_out_from`` and applied to all of them.
    """
    prof = anomaly_profiles(labels, packets)
    shared_dir(packets.sparkSession)
    prof = prof.withColumn("held_out", F.substring("trace_id", 1, 8) >= F.lit(held_out_from)).checkpoint()
    for c in ("frames", "bytes", "dsts", "dports", "srcs", "span"):
        prof = prof.withColumn(c, F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))))
    indexer = StringIndexer(inputCol="taxonomy", outputCol="y", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=list(PROFILE_INPUTS), outputCol="v", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="v", labelCol="y", numTrees=trees, seed=seed)
    train = prof.where(~F.col("held_out"))
    model = Pipeline(stages=[indexer, assemble, forest]).fit(train)
    names = F.array(*[F.lit(x) for x in model.stages[0].labels])
    out = model.transform(prof)
    return out.select(
        "anomaly_id", "trace_id", "taxonomy",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "held_out")


TRAFFIC_INPUTS = ("frames", "bytes", "syn_share", "icmp_share", "udp_share", "tcp_share", "dns_share", "dsts", "dports", "srcs")


def taxonomy_scores(predicted: DataFrame) -> dict[str, float]:
    """Accuracy and macro-F1 over the held-out rows of :func:`anomaly_taxonomy_quality`."""
    # One row per pair of taxonomies.
    cells = predicted.where("held_out").groupBy("taxonomy", "predicted").count().collect()
    hits = {r["taxonomy"]: r["count"] for r in cells if r["taxonomy"] == r["predicted"]}
    held, given = Counter(), Counter()
    for r in cells:
        held[r["taxonomy"]] += r["count"]
        given[r["predicted"]] += r["count"]
    total = sum(held.values())
    return {"accuracy": sum(hits.values()) / total, "macro_f1": sum(2 * hits.get(t, 0) / (n + given[t]) for t, n in held.items()) / len(held)} if total else {}


def anomaly_taxonomy_quality(labels: DataFrame, packets: DataFrame, held_out_from: str = HELD_OUT_FROM,
                             trees: int = 60, seed: int = 11) -> DataFrame:
    """(anomaly_id, taxonomy, held_out, predicted): how far an anomaly's own frames tell its taxonomy.

    The forest sees nothing but the matched frames of each anomaly and learns only
    from captures before ``held_out_from``. Taxonomies weigh the same, however rare.
    """
    shared_dir(packets.sparkSession)
    stored = packets.select("trace_id").distinct()
    rows = labels.join(stored, "trace_id", "left_semi")
    data = (rows.select("anomaly_id", "taxonomy", (F.substring("trace_id", 1, 8) >= held_out_from).alias("held_out"))
            .join(frame_profiles(matched_frames(rows, packets)), "anomaly_id", "left").fillna(0.0).fillna(0))
    data = data.withColumns({c: F.log1p(F.col(c).cast("double")) for c in ("frames", "bytes", "dsts", "dports", "srcs")}).checkpoint()
    train = data.where("NOT held_out")
    shares = train.groupBy("taxonomy").agg((1 / F.count(F.lit(1))).alias("weight"))
    kinds = [r["taxonomy"] for r in shares.orderBy("taxonomy").collect()]
    names = F.array(*[F.lit(k) for k in kinds]).cast("array<string>")
    result = ["anomaly_id", "taxonomy", "held_out"]
    if len(kinds) < 2:
        return data.select(*result, F.get(names, 0).alias("predicted"))
    assemble = VectorAssembler(inputCols=list(TRAFFIC_INPUTS), outputCol="v")
    forest = RandomForestClassifier(featuresCol="v", labelCol="y", weightCol="weight", numTrees=trees, seed=seed)
    taught = train.join(shares, "taxonomy").withColumn("y", (F.array_position(names, F.col("taxonomy")) - 1).cast("double"))
    model = Pipeline(stages=[assemble, forest]).fit(taught)
    predicted = model.transform(data).select(*result, F.get(names, F.col("prediction").cast("int")).alias("predicted"))
    log.info("anomaly_taxonomy_quality: held-out scores %s", taxonomy_scores(predicted))
    return predicted
