"""The token decoding rules as SQL text (DuckDB dialect).

The reference statements that check queries against another engine are
written with these fragments, so they decode tokens exactly as the Spark
column expressions in :mod:`tracefold.functions.decode` do.
"""

from __future__ import annotations

# Surrounding white space: space, tab, newline, carriage return, form feed, vertical tab.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_HEX = r"^(0[xX])?([0-9a-fA-F]{1,15})$"
_IPV4 = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"


def trim_ws(x: str) -> str:
    return f"trim({x}, {_WS})"


def dec(x: str) -> str:
    """Finite decimal value of a token after trimming, else NULL."""
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def hexw(x: str) -> str:
    """Flag word of a hexadecimal token with optional 0x/0X prefix, else NULL."""
    d = f"regexp_extract({x}, '{_HEX}', 2)"
    return f"(CASE WHEN {d} != '' THEN TRY_CAST('0x' || {d} AS BIGINT) END)"


def ipv4(x: str) -> str:
    """32-bit value of a trimmed dotted quad with octets of at most 255, else NULL."""
    t = trim_ws(x)
    o = [f"TRY_CAST(regexp_extract({t}, '{_IPV4}', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = f"regexp_matches({t}, '{_IPV4}') AND " + " AND ".join(f"{v} <= 255" for v in o)
    return f"(CASE WHEN {ok} THEN {o[0]} * 16777216 + {o[1]} * 65536 + {o[2]} * 256 + {o[3]} END)"


def num(field: str, token: str) -> str:
    """Numeric value of a profiled token: hexadecimal for tcp_flags, decimal otherwise."""
    return f"(CASE WHEN {field} = 'tcp_flags' THEN CAST({hexw(token)} AS DOUBLE) ELSE {dec(token)} END)"


def utc_micros(us: str) -> str:
    """A UTC timestamp from epoch microseconds."""
    return f"timezone('UTC', make_timestamp(CAST({us} AS BIGINT)))"


def epoch_us(x: str) -> str:
    """Epoch microseconds (floored) of a decimal seconds text, else NULL."""
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') "
            f"THEN CAST(floor(TRY_CAST({t} AS DECIMAL(38, 9)) * 1000000) AS BIGINT) END)")


def minute_of(x: str) -> str:
    """Start of the UTC minute of a decimal epoch-seconds text."""
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN "
            f"{utc_micros(f'floor(TRY_CAST({t} AS DECIMAL(38, 9)) / 60) * 60 * 1000000')} END)")


def tokens(table: str, field: str, keys: str = "trace_id") -> str:
    """SELECT of (keys, field, token) rows of one field."""
    return f"SELECT {keys}, '{field}' AS field, unnest(string_split({field}, ',')) AS token FROM {table}"


def tokens_of(table: str, fields, keys: str = "trace_id") -> str:
    return "\n  UNION ALL ".join(tokens(table, f, keys) for f in fields)


def values_list(name: str, items) -> str:
    """An inline table of one text column."""
    rows = ", ".join(f"('{i}')" for i in items)
    return f"(VALUES {rows}) AS {name}({name})"
