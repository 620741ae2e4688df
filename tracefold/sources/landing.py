"""The landing folder: its listing and the raw lines of captures not yet loaded.

A capture file is one trace; its whole file name is the trace id and its first
eight characters the capture day. Files still being copied carry the suffix
``._COPYING_`` and are never loaded. A line is well formed when it splits at
tabs into exactly 23 cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import trace_day_of
from tracefold.schema import EXPORT_FIELDS, PARTIAL_SUFFIX

CELL_COUNT = len(EXPORT_FIELDS)


def is_partial(name: Column) -> Column:
    return name.endswith(PARTIAL_SUFFIX)


def trace_manifest(listing: DataFrame) -> DataFrame:
    """One row per listed file with its trace keys and kind (partial, empty or capture)."""
    name = F.col("file_name")
    kind = (F.when(is_partial(name), F.lit("partial"))
            .when(F.col("size_bytes") == 0, F.lit("empty"))
            .otherwise(F.lit("capture")))
    return listing.select(
        "file_name", name.alias("trace_id"), trace_day_of(name).alias("trace_day"),
        "size_bytes", "modified_at", kind.alias("kind"))


def landed_captures(listing: DataFrame) -> DataFrame:
    """Listed files that are not partial uploads: (trace_id, trace_day, size_bytes, modified_at)."""
    name = F.col("file_name")
    return listing.where(~is_partial(name)).select(
        name.alias("trace_id"), trace_day_of(name).alias("trace_day"), "size_bytes", "modified_at")


def line_cells(line: Column) -> Column:
    """Tab-separated cells of a line; a trailing carriage return stays in the last cell."""
    return F.split(line, "\t", -1)


def read_traces(lines: DataFrame) -> DataFrame:
    """Raw lines parsed into the 23 named export cells, keeping file and line number."""
    cells = line_cells(F.col("line"))
    return lines.select(
        "file_name", "line_no", F.size(cells).cast("int").alias("cells"),
        *[F.get(cells, i).alias(name) for i, name in enumerate(EXPORT_FIELDS)],
    )


def line_checks(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, cells, ok): cell count and verdict of every line."""
    n = F.size(line_cells(F.col("line")))
    return lines.select("file_name", "line_no", "line", n.cast("int").alias("cells"),
                        (n == CELL_COUNT).alias("ok"))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a 23-cell record, with its location and reason."""
    checked = line_checks(lines).where(~F.col("ok"))
    reason = (F.when(F.col("line") == "", F.lit("empty"))
              .when(F.col("cells") < CELL_COUNT, F.lit("short"))
              .otherwise(F.lit("long")))
    return checked.select("file_name", "line_no", "cells", reason.alias("reason"), "line")


def file_line_stats(lines: DataFrame) -> DataFrame:
    """(file_name, lines, bad_lines) per landed file that has lines."""
    whole = F.size(line_cells(F.col("line"))) == CELL_COUNT
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(~whole, 1)).cast("long").alias("bad_lines"),
    )


def validate_traces(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Verdict per landed capture: 'empty' (no lines), 'malformed' (a bad line) or 'ok'."""
    stats = file_line_stats(lines).withColumnRenamed("file_name", "trace_id")
    caps = landed_captures(listing).select("trace_id").join(stats, "trace_id", "left")
    lines_n = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    bad_n = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long")
    verdict = F.when(lines_n == 0, "empty").when(bad_n > 0, "malformed").otherwise("ok")
    return caps.select("trace_id", lines_n.alias("lines"), bad_n.alias("bad_lines"), verdict.alias("verdict"))


def pending_traces(listing: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Landed captures whose name equals no stored trace id (exact comparison)."""
    caps = landed_captures(listing)
    # Distinct first: one row per trace and task reaches the join, not one per packet.
    return caps.join(stored_ids.select("trace_id").distinct(), "trace_id", "left_anti").select(
        "trace_id", "trace_day", "size_bytes")


def parsed_packets(lines: DataFrame) -> DataFrame:
    """Well-formed lines as packet rows: trace_id, trace_day and the 23 cells."""
    cells = line_cells(F.col("line"))
    return lines.where(F.size(cells) == CELL_COUNT).select(
        F.col("file_name").alias("trace_id"), trace_day_of("file_name").alias("trace_day"),
        *[F.get(cells, i).alias(name) for i, name in enumerate(EXPORT_FIELDS)],
    )


def reexport_diff(listing: DataFrame, lines: DataFrame, packets: DataFrame) -> DataFrame:
    """Multiset comparison of each re-exported capture with the stored rows of its trace."""
    caps = landed_captures(listing).select("trace_id")
    stored_ids = packets.select("trace_id").distinct()
    with_lines = lines.select(F.col("file_name").alias("trace_id")).distinct()
    reexports = caps.join(stored_ids, "trace_id", "left_semi").join(with_lines, "trace_id", "left_semi")

    stats = file_line_stats(lines).withColumnRenamed("file_name", "trace_id")
    cells = line_cells(F.col("line"))
    landed = (lines.join(reexports.withColumnRenamed("trace_id", "file_name"), "file_name", "left_semi")
              .where(F.size(cells) == CELL_COUNT)
              .select(F.col("file_name").alias("trace_id"), F.concat_ws("\t", cells).alias("row")))
    stored = (packets.join(reexports, "trace_id", "left_semi")
              .select("trace_id", F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in EXPORT_FIELDS])
                      .alias("row")))
    tagged = (landed.select("trace_id", "row", F.lit(0).alias("s"), F.lit(1).alias("l"))
              .unionByName(stored.select("trace_id", "row", F.lit(1).alias("s"), F.lit(0).alias("l"))))
    per_row = tagged.groupBy("trace_id", "row").agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    per_trace = per_row.groupBy("trace_id").agg(
        F.sum("s").cast("long").alias("stored"),
        F.sum("l").cast("long").alias("landed"),
        F.sum(F.least("s", "l")).cast("long").alias("common"),
    )
    out = reexports.join(per_trace, "trace_id", "left").join(stats, "trace_id", "left")
    stored_n = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    common_n = F.coalesce(F.col("common"), F.lit(0)).cast("long")
    return out.select(
        "trace_id", stored_n.alias("stored"), landed_n.alias("landed"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long").alias("bad_lines"),
        common_n.alias("common"), (stored_n - common_n).alias("only_stored"),
        (landed_n - common_n).alias("only_landed"))


# ---------------------------------------------------------------- reference SQL

_CELLS = "len(string_split(line, chr(9)))"
_LANDED = "SELECT file_name AS trace_id, substr(file_name, 1, 8) AS trace_day, size_bytes FROM capture_files WHERE NOT suffix(file_name, '._COPYING_')"
_STATS = f"SELECT file_name AS trace_id, count(*) AS lines, count(CASE WHEN {_CELLS} != 23 THEN 1 END) AS bad_lines FROM capture_lines GROUP BY file_name"

TRACE_MANIFEST_SQL = """
SELECT file_name, file_name AS trace_id, substr(file_name, 1, 8) AS trace_day, size_bytes, modified_at,
  CASE WHEN suffix(file_name, '._COPYING_') THEN 'partial' WHEN size_bytes = 0 THEN 'empty' ELSE 'capture' END AS kind
FROM capture_files
"""

READ_TRACES_SQL = (f"SELECT file_name, line_no, CAST({_CELLS} AS INTEGER) AS cells, "
                   + ", ".join(f"string_split(line, chr(9))[{i + 1}] AS {c}" for i, c in enumerate(EXPORT_FIELDS))
                   + " FROM capture_lines")

VALIDATE_TRACES_SQL = f"""
WITH caps AS ({_LANDED}), s AS ({_STATS})
SELECT trace_id, coalesce(lines, 0) AS lines, coalesce(bad_lines, 0) AS bad_lines,
  CASE WHEN coalesce(lines, 0) = 0 THEN 'empty' WHEN bad_lines > 0 THEN 'malformed' ELSE 'ok' END AS verdict
FROM caps LEFT JOIN s USING (trace_id)
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_name, line_no, CAST({_CELLS} AS INTEGER) AS cells,
  CASE WHEN line = '' THEN 'empty' WHEN {_CELLS} < 23 THEN 'short' ELSE 'long' END AS reason, line
FROM capture_lines WHERE {_CELLS} != 23
"""

PENDING_TRACES_SQL = f"SELECT * FROM ({_LANDED}) WHERE trace_id NOT IN (SELECT trace_id FROM packets)"

_ROW = "concat_ws(chr(9), " + ", ".join(f"coalesce({c}, '')" for c in EXPORT_FIELDS) + ")"

REEXPORT_DIFF_SQL = f"""
WITH re AS (SELECT trace_id FROM ({_LANDED}) WHERE trace_id IN (SELECT trace_id FROM packets)
              AND trace_id IN (SELECT file_name FROM capture_lines)),
lc AS (SELECT file_name AS trace_id, line AS row, count(*) AS c FROM capture_lines
       WHERE file_name IN (SELECT trace_id FROM re) AND {_CELLS} = 23 GROUP BY ALL),
sc AS (SELECT trace_id, {_ROW} AS row, count(*) AS c FROM packets WHERE trace_id IN (SELECT trace_id FROM re) GROUP BY ALL),
j AS (SELECT coalesce(lc.trace_id, sc.trace_id) AS trace_id, coalesce(lc.c, 0) AS l, coalesce(sc.c, 0) AS s
      FROM lc FULL OUTER JOIN sc ON lc.trace_id = sc.trace_id AND lc.row = sc.row),
agg AS (SELECT trace_id, sum(s) AS stored, sum(l) AS landed, sum(least(s, l)) AS common FROM j GROUP BY trace_id),
st AS ({_STATS})
SELECT re.trace_id, CAST(coalesce(stored, 0) AS BIGINT) AS stored, CAST(coalesce(landed, 0) AS BIGINT) AS landed,
  coalesce(bad_lines, 0) AS bad_lines, CAST(coalesce(common, 0) AS BIGINT) AS common,
  CAST(coalesce(stored, 0) - coalesce(common, 0) AS BIGINT) AS only_stored,
  CAST(coalesce(landed, 0) - coalesce(common, 0) AS BIGINT) AS only_landed
FROM re LEFT JOIN agg USING (trace_id) LEFT JOIN st USING (trace_id)
"""

# Results of the writing jobs, stated over their input tables.
_PENDING_VERDICTS = f"""
SELECT trace_id, trace_day,
  CASE WHEN coalesce(lines, 0) > 0 AND coalesce(bad_lines, 0) = 0 THEN 'ok' ELSE 'failed' END AS status,
  coalesce(lines, 0) AS lines
FROM ({_LANDED}) LEFT JOIN ({_STATS}) USING (trace_id)"""

INGEST_TRACES_SQL = f"SELECT trace_id, trace_day, status, lines FROM ({_PENDING_VERDICTS}) WHERE trace_id NOT IN (SELECT trace_id FROM packets)"

INGEST_RESTART_SQL = f"SELECT trace_id, trace_day, lines AS rows FROM ({INGEST_TRACES_SQL}) WHERE status = 'ok'"

UPSERT_PACKETS_SQL = f"""
WITH acc AS (SELECT trace_id, lines FROM ({_PENDING_VERDICTS}) WHERE status = 'ok'),
st AS (SELECT trace_id, count(*) AS rows FROM packets WHERE trace_id NOT IN (SELECT trace_id FROM acc) GROUP BY trace_id)
SELECT trace_id, lines AS rows, 'landing' AS source FROM acc
UNION ALL SELECT trace_id, rows, 'store' AS source FROM st
"""

PROVISION_FEATURE_DAYS_SQL = f"""
WITH k AS (SELECT DISTINCT trace_day, trace_id, 1 AS s FROM packets
           UNION ALL SELECT trace_day, trace_id, 0 AS s FROM ({_LANDED})),
d AS (SELECT trace_day, trace_id, max(s) AS s FROM k GROUP BY ALL)
SELECT trace_day, count(*) AS traces, sum(s) AS stored FROM d GROUP BY trace_day
"""

_UNFINISHED = """SELECT trace_id, min(trace_day) AS trace_day FROM packets
  WHERE trace_id NOT IN (SELECT trace_id FROM run_ledger WHERE stage = 'features' AND status = 'ok')
  GROUP BY trace_id"""

EXTRACT_FEATURES_SQL = f"""
SELECT trace_id, trace_day, 'ok' AS status, CAST(row_number() OVER (ORDER BY trace_id) AS INTEGER) AS position
FROM ({_UNFINISHED})
"""

EXTRACT_RESTART_SQL = f"SELECT trace_id, CAST(1 AS BIGINT) AS feature_rows, true AS done FROM ({_UNFINISHED})"

NIGHTLY_RUN_SQL = f"""
WITH ing AS ({INGEST_TRACES_SQL}),
stored AS (SELECT trace_id FROM packets UNION SELECT trace_id FROM ing WHERE status = 'ok')
SELECT trace_id, 'ingest' AS stage, status FROM ing
UNION ALL
SELECT trace_id, 'features' AS stage, 'ok' AS status FROM stored
WHERE trace_id NOT IN (SELECT trace_id FROM run_ledger WHERE stage = 'features' AND status = 'ok')
"""

_WHOLE_FRAMES = f"""
SELECT file_name AS trace_id, count(*) AS rows,
  sum(list_sum(list_transform(string_split(string_split(line, chr(9))[2], ','), lambda t: {R.dec('t')}))) AS vol,
  count({R.dec('string_split(line, chr(9))[2]')}) AS num_pkts
FROM capture_lines GROUP BY file_name HAVING count(CASE WHEN {_CELLS} != 23 THEN 1 END) = 0"""

REFRESH_REEXPORTS_SQL = f"""
SELECT trace_id, rows, CAST(1 AS BIGINT) AS feature_rows, vol, num_pkts FROM ({_WHOLE_FRAMES})
WHERE trace_id IN (SELECT trace_id FROM packets) AND trace_id IN (SELECT trace_id FROM ({_LANDED}))
"""

# The files of capture_lines laid out as a folder, with an empty and an unreadable one beside them.
INGEST_TEXT_FOLDER_SQL = f"""
WITH f AS (SELECT DISTINCT file_name AS trace_id FROM capture_lines WHERE NOT suffix(file_name, '._COPYING_')
  UNION ALL VALUES ('201901010000_empty.txt'), ('201901010000_damaged.txt.gz'))
SELECT trace_id, substr(trace_id, 1, 8) AS trace_day, CASE WHEN rows IS NULL THEN 'failed' ELSE 'ok' END AS status,
  coalesce(rows, 0) AS frames, vol, num_pkts
FROM f LEFT JOIN ({_WHOLE_FRAMES}) USING (trace_id)
"""


# ---------------------------------------------------------------- landing folders on storage

def list_landing(spark, folder: str) -> DataFrame:
    """(file_name, size_bytes, modified_at) of every file in a landing folder, empty files included.

    This is a listing of file metadata (one row per file), the same information
    a directory listing prints; no file content is read.
    """
    import datetime as dt

    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for st in fs.listStatus(path):
        if st.isFile():
            when = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, tz=dt.timezone.utc)
            rows.append((st.getPath().getName(), int(st.getLen()), when))
    schema = StructType([StructField("file_name", StringType(), False), StructField("size_bytes", LongType(), False),
                         StructField("modified_at", TimestampType(), False)])
    return spark.createDataFrame(rows, schema)


def landed_name() -> Column:
    """The name of the file that a row was read from."""
    # Names come percent-encoded; '+' is literal, so protect it from form decoding.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def landing_text(spark, folder: str) -> DataFrame:
    """(file_name, line) of every text file in a landing folder, without line numbers.

    A filter on ``file_name`` decides which files are opened at all.
    """
    return spark.read.option("lineSep", "\n").text(folder).select(
        landed_name().alias("file_name"), F.col("value").alias("line"))


def read_landing_lines(spark, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every text file in a landing folder.

    Lines end at ``\\n`` only, so a carriage return before it stays in the
    line. Files are read in splits; each line is numbered by its position in
    its split plus the lines of the file's earlier splits, so no file has to
    be read by a single task.
    """
    from pyspark.sql import Window

    raw = spark.read.option("lineSep", "\n").text(folder).select(
        landed_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    sizes = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    local = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("pos"))
    numbered = raw.withColumn("local", local).join(offsets, ["file_name", "block"])
    return numbered.select("file_name", (F.col("offset") + F.col("local")).cast("long").alias("line_no"), "line")
