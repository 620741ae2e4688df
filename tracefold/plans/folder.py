"""From a landing folder of exported text files to stored packets and feature rows.

The run plan holds the folder's captures that no earlier run has loaded; it comes
from the listing alone, so a file that cannot be read does not stop the run before
it starts. Captures are then read in batches, each batch opening only its own
files. A batch that fails is tried again in halves until the damaged file stands
alone; it is logged as failed, and all others are loaded. Started again, a run
skips what it loaded and tries failed captures anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.ledger import finished_traces
from tracefold.operators.ranking import global_position
from tracefold.plans.batches import run_batches
from tracefold.plans.extract import ExtractPaths, run_extract
from tracefold.plans.ingest import STAGE, capture_verdicts
from tracefold.session import join_path
from tracefold.sources import store
from tracefold.sources.landing import landed_captures, landing_text, list_landing, parsed_packets


@dataclass(frozen=True)
class FolderPaths:
    store: str      # packet store
    features: str   # feature store
    ledger: str     # append-only run ledger
    state: str      # this run's own folder


def ingest_folder(spark: SparkSession, folder: str, paths: FolderPaths, run_id: str, batch_size: int = 1000) -> None:
    """Store the packets of every capture in ``folder`` not loaded yet, and log one ingest status each."""
    plan_path = join_path(paths.state, "plan")
    if not store.path_exists(spark, join_path(plan_path, "_SUCCESS")):
        loaded = finished_traces(store.read_ledger(spark, paths.ledger), STAGE)
        waiting = landed_captures(list_landing(spark, folder)).select("trace_id", "trace_day").join(
            loaded, "trace_id", "left_anti")
        global_position(waiting, "trace_id").write.mode("overwrite").parquet(plan_path)
    todo = spark.read.parquet(plan_path).join(
        finished_traces(store.read_ledger(spark, paths.ledger), STAGE), "trace_id", "left_anti")
    lines = landing_text(spark, folder)

    def log(statuses: DataFrame) -> None:
        store.append_ledger(store.ledger_rows(statuses, run_id, STAGE), paths.ledger)

    def of(names: list[str]) -> DataFrame:
        # At most one batch of names; as literals they keep all other files closed.
        return lines.where(F.col("file_name").isin(names))

    def work(part: DataFrame) -> None:
        captures = part.select("trace_id", "trace_day")
        verdicts = capture_verdicts(captures, of([r["trace_id"] for r in captures.collect()])).select(
            "trace_id", "status", "detail").collect()
        accepted = [r["trace_id"] for r in verdicts if r["status"] == "ok"]
        if accepted:
            store.write_packets(parsed_packets(of(accepted)), paths.store)
        log(spark.createDataFrame(verdicts, "trace_id string, status string, detail string"))

    run_batches(todo, work, lambda part, detail: log(
        part.select("trace_id", F.lit("failed").alias("status"), F.lit(detail).alias("detail"))), batch_size)


def folder_status(spark: SparkSession, folder: str, paths: FolderPaths) -> DataFrame:
    """(trace_id, trace_day, status, frames, vol, num_pkts) of every capture in ``folder`` as now stored."""
    captures = landed_captures(list_landing(spark, folder)).select("trace_id", "trace_day")
    loaded = finished_traces(store.read_ledger(spark, paths.ledger), STAGE).withColumn("loaded", F.lit(True))
    frames = store.read_store(spark, paths.store).groupBy("trace_id").agg(F.count(F.lit(1)).alias("frames"))
    features = store.read_features(spark, paths.features).select("trace_id", "vol", F.col("num_pkts").cast("long"))
    return (captures.join(loaded, "trace_id", "left").join(frames, "trace_id", "left").join(features, "trace_id", "left")
            .select("trace_id", "trace_day", F.when(F.col("loaded"), "ok").otherwise("failed").alias("status"),
                    F.coalesce("frames", F.lit(0)).cast("long").alias("frames"), "vol", "num_pkts"))


def load_folder(spark: SparkSession, folder: str, paths: FolderPaths, run_id: str, batch_size: int = 1000) -> DataFrame:
    """Ingest a folder, store the features of the traces it brought, and return the status of its captures."""
    ingest_folder(spark, folder, paths, run_id, batch_size)
    run_extract(spark, ExtractPaths(paths.store, paths.features, paths.ledger, join_path(paths.state, "features")),
                run_id, batch_size=batch_size)
    return folder_status(spark, folder, paths)
