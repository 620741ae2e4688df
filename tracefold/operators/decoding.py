"""Token-level views of the packet store: flattening, decoding tables, quality.

Decoding tables are built by counting distinct token texts first (map-side
combined) and decoding each distinct text once afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import decimal_value, hex_word, ipv4_value
from tracefold.functions.tokens import explode_fields, split_cell
from tracefold.schema import ADDRESS_FIELDS, ANALYZED_FIELDS, FLAG_FIELDS


def explode_tokens(packets: DataFrame) -> DataFrame:
    """(trace_id, field, position, token): one row per token of the 22 analysed fields."""
    return explode_fields(packets, ANALYZED_FIELDS, ("trace_id",), with_position=True)


def decode_tcp_flags(packets: DataFrame) -> DataFrame:
    """Every distinct tcp_flags spelling with its flag word, uses and traces."""
    toks = explode_fields(packets, ["tcp_flags"], ("trace_id",)).where(F.col("token") != "")
    per_trace = toks.groupBy("token", "trace_id").agg(F.count(F.lit(1)).alias("cnt"))
    out = per_trace.groupBy("token").agg(
        F.sum("cnt").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("traces"),
    )
    return out.select("token", hex_word("token").alias("flags"), "occurrences", "traces")


def encode_ipv4(packets: DataFrame) -> DataFrame:
    """Every distinct source or destination token with its 32-bit value and uses."""
    toks = explode_fields(packets, ADDRESS_FIELDS, ()).where(F.col("token") != "")
    out = toks.groupBy("field", "token").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    return out.select("field", "token", ipv4_value("token").alias("address"), "occurrences")


def token_is_valid(field: Column, token: Column) -> Column:
    """Whether a non-empty token decodes under its field's rule."""
    return (
        F.when(field == "tcp_flags", hex_word(token).isNotNull())
        .when(field == "ip_version", token.isin("4", "6"))
        .when(field.isin(*ADDRESS_FIELDS), ipv4_value(token).isNotNull())
        .when(field.isin(*FLAG_FIELDS), token.isin("0", "1"))
        .otherwise(decimal_value(token).isNotNull())
    )


def field_quality(packets: DataFrame) -> DataFrame:
    """Per trace and field: NULL, empty and multi-valued cells, tokens and undecodable tokens."""
    # Cells are counted per (trace, field code, cell text) first; each distinct cell is checked once.
    args = [c for i, f in enumerate(ANALYZED_FIELDS) for c in (F.lit(i).cast("tinyint"), F.col(f))]
    codes = packets.select("trace_id", F.stack(F.lit(len(ANALYZED_FIELDS)), *args).alias("fid", "cell"))
    counted = codes.groupBy("trace_id", "fid", "cell").agg(F.count(F.lit(1)).alias("cnt"))
    names = F.array(*[F.lit(f) for f in ANALYZED_FIELDS])
    freq = counted.select("trace_id", F.element_at(names, F.col("fid").cast("int") + 1).alias("field"), "cell", "cnt")
    toks = split_cell("cell")
    field = F.col("field")
    bad = F.size(F.filter(toks, lambda t: (t != "") & ~token_is_valid(field, t)))
    per_cell = freq.select(
        "trace_id", "field", "cnt",
        F.col("cell").isNull().alias("is_null"),
        (F.col("cell") == "").alias("is_empty"),
        F.col("cell").contains(",").alias("is_multi"),
        F.when(F.col("cell").isNotNull(), F.size(toks)).otherwise(0).alias("n_tokens"),
        F.when(F.col("cell").isNotNull(), bad).otherwise(0).alias("n_bad"),
    )

    def total(cond_or_weight: Column) -> Column:
        return F.coalesce(F.sum(cond_or_weight), F.lit(0)).cast("long")

    cnt = F.col("cnt")
    return per_cell.groupBy("trace_id", "field").agg(
        total(F.when(~F.col("is_null"), cnt)).alias("cells"),
        total(F.when(F.col("is_null"), cnt)).alias("null_cells"),
        total(F.when(F.col("is_empty"), cnt)).alias("empty_cells"),
        total(F.when(F.col("is_multi"), cnt)).alias("multi_cells"),
        total(cnt * F.col("n_tokens")).alias("tokens"),
        total(cnt * F.col("n_bad")).alias("bad_tokens"),
    )


# ---------------------------------------------------------------- reference SQL

EXPLODE_TOKENS_SQL = "\nUNION ALL\n".join(
    f"SELECT trace_id, '{f}' AS field, CAST(unnest(range(1, len(string_split({f}, ',')) + 1)) AS INTEGER) AS position, "
    f"unnest(string_split({f}, ',')) AS token FROM packets WHERE {f} IS NOT NULL"
    for f in ANALYZED_FIELDS
)

DECODE_TCP_FLAGS_SQL = f"""
WITH t AS ({R.tokens('packets', 'tcp_flags')})
SELECT token, {R.hexw('token')} AS flags, count(*) AS occurrences, count(DISTINCT trace_id) AS traces
FROM t WHERE token != '' GROUP BY token
"""

ENCODE_IPV4_SQL = f"""
WITH t AS ({R.tokens_of('packets', ADDRESS_FIELDS)})
SELECT field, token, {R.ipv4('token')} AS address, count(*) AS occurrences
FROM t WHERE token != '' GROUP BY field, token
"""

_VALID = (f"(CASE WHEN field = 'tcp_flags' THEN {R.hexw('token')} IS NOT NULL "
          f"WHEN field = 'ip_version' THEN token IN ('4', '6') "
          f"WHEN field IN ('ip_src', 'ip_dst') THEN {R.ipv4('token')} IS NOT NULL "
          f"WHEN field IN ({', '.join(repr(f) for f in FLAG_FIELDS)}) THEN token IN ('0', '1') "
          f"ELSE {R.dec('token')} IS NOT NULL END)")

FIELD_QUALITY_SQL = f"""
WITH c AS ({' UNION ALL '.join(f"SELECT trace_id, '{f}' AS field, {f} AS cell FROM packets" for f in ANALYZED_FIELDS)}),
cs AS (SELECT trace_id, field, count(cell) AS cells, count(*) - count(cell) AS null_cells,
         count(CASE WHEN cell = '' THEN 1 END) AS empty_cells,
         count(CASE WHEN contains(cell, ',') THEN 1 END) AS multi_cells
       FROM c GROUP BY trace_id, field),
t AS (SELECT trace_id, field, unnest(string_split(cell, ',')) AS token FROM c),
ts AS (SELECT trace_id, field, count(*) AS tokens,
         count(CASE WHEN token != '' AND NOT {_VALID} THEN 1 END) AS bad_tokens
       FROM t GROUP BY trace_id, field)
SELECT cs.trace_id, cs.field, cells, null_cells, empty_cells, multi_cells,
  CAST(coalesce(tokens, 0) AS BIGINT) AS tokens, CAST(coalesce(bad_tokens, 0) AS BIGINT) AS bad_tokens
FROM cs LEFT JOIN ts USING (trace_id, field)
"""
