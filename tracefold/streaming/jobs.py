"""Structured Streaming jobs over landed lines, the landing listing and the packet store.

Every job reads a file source and writes through ``foreachBatch``: each
micro-batch writes its result under ``<sink>/batch=<id>`` with overwrite, so a
batch replayed after a failure (same id, same offsets from the checkpoint)
replaces its own output instead of adding to it. That gives exactly-once
results without a transactional sink.

Counting jobs keep no streaming state: each batch writes partial counts of
its own rows, and the result view adds the partials up. A late line, however
late, lands in a later batch and is added to its minute there, so nothing is
dropped and no watermark has to guess how late lines can be. State held by
Spark is limited to the landing watch, which remembers one key per file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import decimal_value, hex_word, is_syn, minute_bin, trim_ws
from tracefold.functions.tokens import explode_fields, split_cell
from tracefold.operators.features import trace_features
from tracefold.operators.reports import top_k_per_group
from tracefold.plans.ingest import IngestPaths, run_ingest
from tracefold.schema import PACKET_SCHEMA
from tracefold.session import join_path
from tracefold.sources import store
from tracefold.sources.landing import CELL_COUNT, landed_captures, line_cells, parsed_packets

LINE_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])

LISTING_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("size_bytes", LongType(), False),
    StructField("modified_at", TimestampType(), False),
])


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet file source; ``files_per_batch`` bounds the size of each micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def run_batches(stream: DataFrame, sink: str, checkpoint: str,
                transform: Callable[[DataFrame, int], DataFrame | None]) -> None:
    """Drain the source: every micro-batch's ``transform`` result goes to ``<sink>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id)
        if out is not None:
            out.write.mode("overwrite").parquet(join_path(sink, f"batch={batch_id}"))

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All batch outputs of a sink with the given schema (empty before the first batch)."""
    if not store.path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())


def _good_lines(lines: DataFrame) -> DataFrame:
    cells = line_cells(F.col("line"))
    return lines.where(F.size(cells) == CELL_COUNT).select(
        "file_name", F.get(cells, 0).alias("timestamp"), F.get(cells, 1).alias("frame_len"),
        F.get(cells, 21).alias("ip_src"))


def _frame_bytes(cell) -> F.Column:
    return F.coalesce(F.aggregate(split_cell(cell), F.lit(0.0),
                                  lambda acc, t: acc + F.coalesce(decimal_value(t), F.lit(0.0))), F.lit(0.0))


# ---------------------------------------------------------------- minute volume

MINUTE_PARTIALS = StructType([
    StructField("file_name", StringType()), StructField("minute", TimestampType()),
    StructField("frames", LongType()), StructField("bytes", DoubleType()),
])
TOP_PARTIALS = StructType([
    StructField("window_start", TimestampType()), StructField("src", StringType()),
    StructField("tokens", LongType()),
])
SYN_PARTIALS = StructType([
    StructField("trace_id", StringType()), StructField("window_start", TimestampType()),
    StructField("dst", StringType()), StructField("src", StringType()), StructField("syns", LongType()),
])
SYN_ALERTS = StructType([
    StructField("trace_id", StringType()), StructField("window_start", TimestampType()),
    StructField("dst", StringType()), StructField("syns", LongType()), StructField("sources", LongType()),
])
ANNOUNCED = StructType([
    StructField("trace_id", StringType()), StructField("trace_day", StringType()),
    StructField("size_bytes", LongType()), StructField("modified_at", TimestampType()),
    StructField("stored", BooleanType()),
])


def minute_volume_partials(lines: DataFrame) -> DataFrame:
    """Frames and bytes per (file, minute) of one batch of lines."""
    good = _good_lines(lines).select("file_name", minute_bin("timestamp").alias("minute"),
                                     _frame_bytes(F.col("frame_len")).alias("b"))
    return (good.where(F.col("minute").isNotNull()).groupBy("file_name", "minute")
            .agg(F.count(F.lit(1)).cast("long").alias("frames"), F.sum("b").alias("bytes")))


def stream_minute_volume(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_batch: int = 1) -> None:
    run_batches(read_stream(spark, source, LINE_SCHEMA, files_per_batch), sink, checkpoint,
                lambda df, _: minute_volume_partials(df))


def minute_volume(spark: SparkSession, sink: str) -> DataFrame:
    """(file_name, minute, frames, bytes) from all batches written so far."""
    parts = read_batches(spark, sink, MINUTE_PARTIALS)
    return parts.groupBy("file_name", "minute").agg(
        F.sum("frames").cast("long").alias("frames"), F.sum("bytes").alias("bytes"))


# ---------------------------------------------------------------- top sources

def top_source_partials(lines: DataFrame) -> DataFrame:
    """Source tokens per (5-minute window start, address) of one batch of lines."""
    good = _good_lines(lines).select(minute_bin("timestamp").alias("minute"), "ip_src")
    good = good.where(F.col("minute").isNotNull())
    toks = explode_fields(good, ["ip_src"], ("minute",)).where(F.col("token") != "")
    raw = toks.groupBy("minute", "token").agg(F.count(F.lit(1)).alias("cnt"))
    # A line belongs to the five windows that start in the five minutes up to its own.
    starts = F.transform(F.sequence(F.lit(0), F.lit(4)),
                         lambda k: F.timestamp_seconds(F.unix_seconds(F.col("minute")) - k * 60))
    per = raw.select(F.explode(starts).alias("window_start"), trim_ws("token").alias("src"), "cnt")
    return per.groupBy("window_start", "src").agg(F.sum("cnt").cast("long").alias("tokens"))


def stream_top_sources(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int = 1) -> None:
    run_batches(read_stream(spark, source, LINE_SCHEMA, files_per_batch), sink, checkpoint,
                lambda df, _: top_source_partials(df))


def top_sources(spark: SparkSession, sink: str, k: int = 5) -> DataFrame:
    """(window_start, rank, src, tokens): the k busiest sources of every window."""
    totals = read_batches(spark, sink, TOP_PARTIALS).groupBy("window_start", "src").agg(
        F.sum("tokens").cast("long").alias("tokens"))
    ranked = top_k_per_group(totals, ["window_start"], [F.col("tokens").desc(), F.col("src").asc()], k, item="src")
    return ranked.select("window_start", "rank", "src", "tokens")


# ---------------------------------------------------------------- SYN alerts

def syn_partials(packets: DataFrame) -> DataFrame:
    """Connection attempts per (trace, minute, destination, source) of one batch of packets."""
    rows = packets.where(F.col("ip_proto") == "6").select(
        "trace_id", minute_bin("timestamp").alias("window_start"),
        trim_ws("ip_dst").alias("dst"), trim_ws("ip_src").alias("src"),
        F.coalesce(is_syn(hex_word("tcp_flags")), F.lit(False)).alias("syn"))
    rows = rows.where(F.col("syn") & F.col("window_start").isNotNull() & F.col("dst").isNotNull())
    return rows.groupBy("trace_id", "window_start", "dst", "src").agg(F.count(F.lit(1)).cast("long").alias("syns"))


def _with(schema: StructType, **partitions: DataType) -> StructType:
    """A schema with the partition columns of its folder added."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in partitions.items())])


def _syn_totals(partials: DataFrame) -> DataFrame:
    per_src = partials.groupBy("trace_id", "window_start", "dst", "src").agg(F.sum("syns").alias("syns"))
    return per_src.groupBy("trace_id", "window_start", "dst").agg(
        F.sum("syns").cast("long").alias("syns"), F.count("src").cast("long").alias("sources"))


def stream_syn_alerts(spark: SparkSession, packet_source: str, sink: str, checkpoint: str,
                      min_syns: int = 100, files_per_batch: int = 1) -> None:
    """Write an alert when a destination's attempts within a minute reach ``min_syns``, once for each.

    A micro-batch adds its counts to ``<sink>/counts`` and writes its alerts to
    ``<sink>/alerts``. It reads earlier counts only of the capture days that it
    brings rows of. A batch that is replayed replaces its own counts and alerts.
    """
    counts, alerts = join_path(sink, "counts"), join_path(sink, "alerts")
    key = ["trace_id", "window_start", "dst"]
    day = F.substring("trace_id", 1, 8)

    def alert(packets: DataFrame, batch_id: int) -> DataFrame:
        path = join_path(counts, f"batch={batch_id}")
        syn_partials(packets).withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(path)
        new = spark.read.schema(_with(SYN_PARTIALS, day=StringType())).parquet(path)
        days = [r["day"] for r in new.select("day").distinct().collect()]
        so_far = spark.read.schema(_with(SYN_PARTIALS, batch=LongType(), day=StringType())).parquet(counts).where(
            F.col("day").isin(days) & (F.col("batch") <= batch_id))
        reached = _syn_totals(so_far.join(new.select(*key).distinct(), key, "left_semi")).where(F.col("syns") >= min_syns)
        if not store.path_exists(spark, alerts):
            return reached
        told = spark.read.schema(_with(SYN_ALERTS, batch=LongType())).parquet(alerts).where(F.col("batch") < batch_id)
        return reached.join(told.select(*key), key, "left_anti")

    run_batches(read_stream(spark, packet_source, PACKET_SCHEMA, files_per_batch), alerts, checkpoint, alert)


def syn_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """(trace_id, window_start, dst, syns, sources) of every alert, with the attempts that came after it counted."""
    told = read_batches(spark, join_path(sink, "alerts"), SYN_ALERTS).select("trace_id", "window_start", "dst")
    counts = read_batches(spark, join_path(sink, "counts"), SYN_PARTIALS)
    return _syn_totals(counts).join(told, ["trace_id", "window_start", "dst"])


# ---------------------------------------------------------------- landing watch

def stream_landing_watch(spark: SparkSession, listing_source: str, stored_ids: DataFrame, sink: str,
                         checkpoint: str, files_per_batch: int = 1) -> None:
    """Announce each complete capture once: not partial, not empty, first listing wins."""
    listing = read_stream(spark, listing_source, LISTING_SCHEMA, files_per_batch)
    complete = landed_captures(listing).where(F.col("size_bytes") > 0)
    # Spark remembers every announced name in its state store (one key per file).
    once = complete.dropDuplicates(["trace_id"])
    stored = stored_ids.select("trace_id").distinct().withColumn("stored", F.lit(True))
    announced = once.join(stored, "trace_id", "left").select(
        "trace_id", "trace_day", "size_bytes", "modified_at",
        F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))
    run_batches(announced, sink, checkpoint, lambda df, _: df)


def announced_captures(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, ANNOUNCED)


# ---------------------------------------------------------------- ingest

def stream_stage_lines(spark: SparkSession, source: str, stage: str, checkpoint: str,
                       files_per_batch: int = 1) -> None:
    """Copy landed lines into a staging table, one idempotent folder per micro-batch."""
    run_batches(read_stream(spark, source, LINE_SCHEMA, files_per_batch), stage, checkpoint,
                lambda df, _: df.select("file_name", "line_no", "line"))


def finish_streaming_ingest(spark: SparkSession, listing: DataFrame, stage: str, paths: IngestPaths,
                            run_id: str) -> DataFrame:
    """Ingest the staged lines exactly as a batch ingest of the same files would."""
    return run_ingest(spark, listing, read_batches(spark, stage, LINE_SCHEMA), paths, run_id)


# ---------------------------------------------------------------- features as captures complete

BYTES_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("bytes", LongType()), StructField("bad", LongType()),
])
NAMES_SCHEMA = StructType([StructField("file_name", StringType())])

def stream_trace_features(spark: SparkSession, source: str, listing: DataFrame, work: str, features: str,
                          checkpoint: str, files_per_batch: int = 1) -> None:
    """Emit the feature row of each landed capture once all its bytes have arrived.

    Each batch stages its lines and their byte counts; captures whose staged
    bytes (lines plus newlines) reach the listed size and whose lines are all
    well formed are reduced with the fused feature plan, reading only their
    own staged lines, and written to the feature store (partition overwrite).
    """
    stage, sizes, emitted = join_path(work, "lines"), join_path(work, "bytes"), join_path(work, "emitted")
    sizes_of = landed_captures(listing).select(F.col("trace_id").alias("file_name"), "size_bytes")

    def step(batch: DataFrame, batch_id: int) -> None:
        # Staged by file name, so reading a completed capture prunes to its own folders.
        batch.select("file_name", "line_no", "line").write.mode("overwrite").partitionBy("file_name").parquet(
            join_path(stage, f"batch={batch_id}"))
        (batch.groupBy("file_name").agg(F.sum(F.length("line") + 1).cast("long").alias("bytes"),
                                        F.count(F.when(F.size(line_cells(F.col("line"))) != CELL_COUNT, 1))
                                        .cast("long").alias("bad"))
         .write.mode("overwrite").parquet(join_path(sizes, f"batch={batch_id}")))
        totals = read_batches(spark, sizes, BYTES_SCHEMA).groupBy("file_name").agg(F.sum("bytes").alias("bytes"),
                                                                      F.sum("bad").alias("bad"))
        done = read_batches(spark, emitted, NAMES_SCHEMA)
        ready = totals.join(sizes_of, "file_name").where(
            (F.col("bytes") >= F.col("size_bytes")) & (F.col("bad") == 0))
        ready = ready.join(done, "file_name", "left_anti")
        names = [r[0] for r in ready.select("file_name").collect()]
        if not names:
            return
        lines = read_batches(spark, stage, LINE_SCHEMA).where(F.col("file_name").isin(names))
        store.write_features(trace_features(parsed_packets(lines)), features)
        spark.createDataFrame([(n,) for n in names], "file_name string").write.mode("overwrite").parquet(
            join_path(emitted, f"batch={batch_id}"))

    query = (read_stream(spark, source, LINE_SCHEMA, files_per_batch).writeStream
             .foreachBatch(step).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- reference SQL
# What each stream holds once drained, stated over the tables it reads.

_GOOD = "SELECT *, string_split(line, chr(9)) AS c FROM capture_lines WHERE len(string_split(line, chr(9))) = 23"
_BYTES = f"coalesce(list_sum(list_transform(string_split(c[2], ','), lambda x: coalesce({R.dec('x')}, 0.0))), 0.0)"

STREAMING_MINUTE_VOLUME_SQL = f"""
WITH g AS ({_GOOD}), m AS (SELECT file_name, {R.minute_of('c[1]')} AS minute, {_BYTES} AS b FROM g)
SELECT file_name, minute, count(*) AS frames, sum(b) AS bytes FROM m WHERE minute IS NOT NULL GROUP BY ALL
"""

STREAMING_TOP_SOURCES_SQL = f"""
WITH g AS ({_GOOD}),
m AS (SELECT {R.minute_of('c[1]')} AS minute, unnest(string_split(c[22], ',')) AS token FROM g),
t AS (SELECT minute - to_minutes(CAST(k AS BIGINT)) AS window_start, {R.trim_ws('token')} AS src
      FROM m CROSS JOIN range(5) AS r(k) WHERE minute IS NOT NULL AND token != ''),
c AS (SELECT window_start, src, count(*) AS tokens FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY tokens DESC, src ASC) AS rank FROM c)
SELECT window_start, CAST(rank AS INTEGER) AS rank, src, tokens FROM r WHERE rank <= 5
"""

STREAMING_SYN_ALERTS_SQL = f"""
WITH r AS (SELECT trace_id, {R.minute_of('timestamp')} AS window_start, {R.trim_ws('ip_dst')} AS dst,
             {R.trim_ws('ip_src')} AS src, {R.hexw('tcp_flags')} AS w FROM packets WHERE ip_proto = '6')
SELECT trace_id, window_start, dst, count(*) AS syns, count(DISTINCT src) AS sources
FROM r WHERE (w & 2) != 0 AND (w & 16) = 0 AND window_start IS NOT NULL AND dst IS NOT NULL
GROUP BY ALL HAVING count(*) >= 100
"""

STREAMING_LANDING_WATCH_SQL = """
SELECT file_name AS trace_id, substr(file_name, 1, 8) AS trace_day, size_bytes, modified_at,
  file_name IN (SELECT trace_id FROM packets) AS stored
FROM capture_files WHERE NOT suffix(file_name, '._COPYING_') AND size_bytes > 0
"""
