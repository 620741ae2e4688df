"""A copy of packets that can be shared: addresses become pseudonyms that keep which hosts share a network.

Each bit of an address is flipped or kept by a keyed hash of the bits before it.
Two addresses therefore share exactly as many leading bits as their pseudonyms,
and without the key nothing tells which bits were flipped.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions.decode import IPV4_PATTERN, WHITESPACE, ipv4_value
from tracefold.functions.tokens import split_cell
from tracefold.session import join_path
from tracefold.sources import store

# Distinct cells, and leading parts of addresses, that a worker remembers.
REMEMBERED = 200_000

_QUAD = re.compile(IPV4_PATTERN.replace(r"\z", r"\Z"))


@lru_cache(REMEMBERED)
def _leading(part: int, bits: int, key: str) -> int:
    """The pseudonym of the first ``bits`` bits of an address."""
    if not bits:
        return 0
    before = part >> 1
    flip = sha256(f"{key}/{bits - 1}/{before}".encode()).digest()[0] >> 4 & 1
    return _leading(before, bits - 1, key) << 1 | (part & 1 ^ flip)


def _shared_token(token: str, key: str) -> str:
    quad = _QUAD.match(token.strip(WHITESPACE))
    octets = [int(part) for part in quad.groups()] if quad else []
    if not quad or max(octets) > 255:
        return ""
    return ".".join(map(str, _leading(int.from_bytes(octets), 32, key).to_bytes(4)))


@lru_cache(REMEMBERED)
def _shared_cell(cell: str, key: str) -> str:
    return ",".join(_shared_token(token, key) for token in cell.split(","))


def pseudonym(address: str, key: str) -> Column:
    """The pseudonym of a column of 32-bit address values under a secret ``key``."""
    return F.pandas_udf(lambda values: values.map(lambda value: _leading(value, 32, key)), "long")(address)


def shared_cell(cell: str, key: str) -> Column:
    """An address cell with a pseudonym for each address and nothing for any other token."""
    return F.pandas_udf(lambda cells: cells.map(lambda text: _shared_cell(text, key), na_action="ignore"), "string")(cell)


def _cells(packets: DataFrame) -> DataFrame:
    """(cell, uses) of the distinct address cells."""
    return packets.select(F.explode(F.array("ip_src", "ip_dst")).alias("cell")).where("cell IS NOT NULL").groupBy("cell").agg(
        F.count(F.lit(1)).alias("uses"))


def anonymize_packets(packets: DataFrame, target: str, private: str, key: str) -> DataFrame:
    """Write the copy to ``target``; returns (address, pseudonym, uses) with the uses counted in the copy.

    Cells are replaced where their packets are read, so packets move only once, to
    the writers of their trace. The table that leads back to the addresses stays in
    ``private``. Tokens that are no IPv4 address become empty.
    """
    spark = packets.sparkSession
    addresses = (_cells(packets).select(F.explode(split_cell("cell")).alias("token")).select(ipv4_value("token").alias("address"))
                 .where("address IS NOT NULL").distinct())
    addresses.select("address", pseudonym("address", key).alias("pseudonym")).write.parquet(join_path(private, "addresses"))
    store.write_packets(packets.withColumns({c: shared_cell(c, key) for c in ("ip_src", "ip_dst")}), target)

    uses = (_cells(store.read_store(spark, target)).select(F.explode(split_cell("cell")).alias("token"), "uses")
            .groupBy("token").agg(F.sum("uses").alias("uses")).select(ipv4_value("token").alias("pseudonym"), "uses"))
    return spark.read.parquet(join_path(private, "addresses")).join(uses, "pseudonym").select("address", "pseudonym", "uses")
