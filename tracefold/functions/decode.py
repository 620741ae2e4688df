"""Column expressions that decode export tokens.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Each returns NULL for a token it
cannot decode instead of raising, which keeps ANSI mode safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as surrounding white space.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Hexadecimal flag word: optional 0x/0X prefix, then 1 to 15 hex digits.
HEX_PATTERN = r"^(0[xX])?([0-9a-fA-F]{1,15})\z"

# Dotted quad of unsigned decimal numbers.
IPV4_PATTERN = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)\z"

_MAX_DOUBLE = 1.7976931348623157e308

# Epoch seconds from which years have five digits; timestamps end there.
_YEAR_10000 = 253402300800


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip surrounding white space, carriage returns included."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def decimal_value(c, trim: bool = True) -> Column:
    """Token as a finite double, or NULL when it is not a plain decimal number."""
    t = trim_ws(c) if trim else col_of(c)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(v.between(-_MAX_DOUBLE, _MAX_DOUBLE), v)


def hex_word(c) -> Column:
    """Hexadecimal flag word (optional 0x/0X prefix) as a long, NULL when invalid."""
    digits = F.regexp_extract(col_of(c), HEX_PATTERN, 2)
    return F.when(digits != "", F.conv(digits, 16, 10).cast("long"))


def ipv4_value(c) -> Column:
    """Dotted IPv4 address as a 32-bit unsigned value held in a long.

    The token is trimmed of white space first; it must be four decimal
    numbers of at most 255 each, otherwise the result is NULL.
    """
    t = trim_ws(c)
    octets = [F.regexp_extract(t, IPV4_PATTERN, i).try_cast("long") for i in range(1, 5)]
    ok = t.rlike(IPV4_PATTERN)
    for o in octets:
        ok = ok & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok, value)


def is_ipv4(c) -> Column:
    return ipv4_value(c).isNotNull()


def epoch_decimal(c) -> Column:
    """Decimal epoch seconds as an exact decimal(38, 9), NULL when unreadable or beyond the year 9999."""
    t = trim_ws(c)
    seconds = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,9)"))
    return F.when(F.abs(seconds) < _YEAR_10000, seconds)


def epoch_timestamp(c) -> Column:
    """Decimal epoch seconds as a timestamp with microsecond precision."""
    d = epoch_decimal(c)
    return F.timestamp_micros(F.floor(d * 1000000).cast("long"))


def minute_bin(c) -> Column:
    """Start of the UTC minute holding the decimal epoch time ``c``."""
    d = epoch_decimal(c)
    return F.timestamp_seconds((F.floor(d / 60) * 60).cast("long"))


def is_syn(flags_word: Column) -> Column:
    """Connection attempt: SYN bit (2) set, ACK bit (16) clear."""
    return ((flags_word.bitwiseAND(F.lit(2)) != 0) & (flags_word.bitwiseAND(F.lit(16)) == 0))


def is_syn_ack(flags_word: Column) -> Column:
    return ((flags_word.bitwiseAND(F.lit(2)) != 0) & (flags_word.bitwiseAND(F.lit(16)) != 0))


def trace_day_of(name) -> Column:
    """Capture day key: the first eight characters of a trace id."""
    return F.substring(col_of(name), 1, 8)


def capture_start(trace_id) -> Column:
    """Nominal capture start from the first twelve characters (yyyyMMddHHmm, UTC)."""
    head = F.substring(col_of(trace_id), 1, 12)
    return F.when(
        head.rlike(r"^[0-9]{12}$"),
        F.try_to_timestamp(F.concat(head, F.lit("+0000")), F.lit("yyyyMMddHHmmZ")),
    )
