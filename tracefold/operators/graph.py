"""Communication graphs between IPv4 hosts.

The graph has one node per address and one edge per (source, destination)
pair seen in frames whose address cells each hold one valid dotted quad.
Edges are counted with map-side combining before any iteration starts, so
repeated frames and hot sources cost one edge row each.

Both algorithms iterate over DataFrames, one Spark job per round, and cut the
lineage with ``checkpoint()`` (the session's shared checkpoint folder) every
round so the plans stay small and a lost executor recomputes one round only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions import sql_rules as R
from tracefold.functions.decode import ipv4_value
from tracefold.session import shared_dir

# Rounds of PageRank whose scores are combined into a better start for the next ones.
COMBINED = 6


def frame_edges(packets: DataFrame) -> DataFrame:
    """(src, dst, frames): decoded single-address frames, counted per ordered pair."""
    single = ~F.col("ip_src").contains(",") & ~F.col("ip_dst").contains(",")
    pairs = packets.where(single).groupBy("ip_src", "ip_dst").agg(F.count(F.lit(1)).alias("frames"))
    # Inlined, as filters on plain columns would move below the count and decode every frame instead of every pair.
    dec = pairs.select("frames", F.inline(F.array(F.struct(ipv4_value("ip_src").alias("src"), ipv4_value("ip_dst").alias("dst")))))
    dec = dec.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return dec.groupBy("src", "dst").agg(F.sum("frames").cast("long").alias("frames"))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _signature(e: DataFrame) -> tuple:
    """Order-independent fingerprint of a distinct edge set."""
    row = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).collect()[0]
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node of its component.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which
    converge in a logarithmic number of rounds; each round is two grouped
    minimums and two joins on the node key. Rounds go on until the edge set
    no longer changes.
    """
    shared_dir(edges.sparkSession)
    nodes = _nodes(edges)
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    e = e.checkpoint()
    sig = _signature(e)
    while True:
        # Large star: every neighbour larger than u links to the smallest node around u.
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct())
        # Small star: u and its smaller neighbours link to the smallest of them.
        d = large.select(F.col("b").alias("u"), F.col("a").alias("v"))
        m2 = d.groupBy("u").agg(F.min("v").alias("m"))
        small = (d.join(m2, "u").select(F.col("v").alias("x"), "m")
                 .union(m2.select(F.col("u").alias("x"), "m"))
                 .select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct())
        small = small.checkpoint()
        new_sig = _signature(small)
        e = small
        if new_sig == sig:
            break
        sig = new_sig
    # Converged: stars around each component's minimum.
    centre = e.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return nodes.join(centre, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def host_components(packets: DataFrame) -> DataFrame:
    """(address, component, size) over the undirected source-destination graph."""
    comp = connected_components(frame_edges(packets))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("address"), "component", "size")


def _combination(products: Sequence[float], size: int) -> list[float]:
    """Weights adding up to 1 that make the weighted sum of ``size`` changes smallest, given their products in pairs."""
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = products
    gram = gram + np.triu(gram, 1).T
    # The small diagonal keeps this solvable, with a positive sum, when the changes depend on each other.
    weights = np.linalg.solve(gram / np.trace(gram) + 1e-12 * np.eye(size), np.ones(size))
    return [float(w) for w in weights / weights.sum()]


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-4) -> DataFrame:
    """(node, score): weighted PageRank with dangling mass spread over all nodes.

    ``edges`` holds (src, dst, frames) with weights; self-links only add their
    node. Rounds stop once no score changes by more than ``tol`` relative to
    itself; the remaining error is then about damping / (1 - damping) times
    that change. Each round writes its scores with ``checkpoint()``, which
    keeps the plan of the next round as small as the first, and reads them
    back with one aggregate for the convergence test and the dangling mass.

    Plain rounds shrink the error by ``damping`` only, and each moves all edges.
    So after every ``COMBINED`` rounds their scores are mixed such that the
    changes cancel out best (reduced rank extrapolation), and rounds go on from there.
    """
    shared_dir(edges.sparkSession)
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    links = edges.where(F.col("src") != F.col("dst"))
    out_w = links.groupBy("src").agg(F.sum("frames").alias("w"))
    share = (links.join(out_w, "src").select("src", "dst", (F.col("frames") / F.col("w")).alias("p"))
             .checkpoint())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = (nodes.join(has_out, "node", "left")
             .select("node", F.lit(1.0 / n).alias("r"), F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.array().cast("array<double>").alias("past"))
             .checkpoint())
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("r")).collect()[0][0] or 0.0
    masses: list[float] = []
    # No score is smaller than this one, so changes can be compared with it while scores are still rough.
    size = F.greatest(F.col("r"), F.lit((1.0 - damping) / n))
    while True:
        contrib = (share.join(ranks.select(F.col("node").alias("src"), "r"), "src")
                   .groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.select("node", "has_out", F.concat("past", F.array("r")).alias("past"))
               .join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "has_out", "past",
                       (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("r")))
        ranks = new.checkpoint()
        full = len(masses) + 1 == COMBINED
        scores = [F.col("past")[i] for i in range(len(masses) + 1)] + [F.col("r")]
        changes = [(later - earlier) / size for earlier, later in zip(scores, scores[1:])]
        products = [F.sum(changes[i] * changes[j]) for i in range(COMBINED) for j in range(i, COMBINED)] if full else []
        change, dangling, *products = ranks.agg(
            F.max(F.abs(changes[-1])), F.sum(F.when(~F.col("has_out"), F.col("r"))), *products).collect()[0]
        dangling = dangling or 0.0
        masses.append(dangling)
        if change is None or change < tol:
            break
        if full:
            weights = _combination(products, COMBINED)
            mixed = sum((w * s for w, s in zip(weights[1:], scores[2:])), weights[0] * scores[1])
            ranks = ranks.select("node", "has_out", mixed.alias("r"), F.array().cast("array<double>").alias("past"))
            dangling, masses = sum(w * m for w, m in zip(weights, masses)), []
    return ranks.select("node", F.col("r").alias("score"))


def host_rank(packets: DataFrame) -> DataFrame:
    """(address, score, out_frames, in_frames) by PageRank over the frame graph."""
    shared_dir(packets.sparkSession)
    edges = frame_edges(packets).checkpoint()
    scores = pagerank(edges)
    links = edges.where(F.col("src") != F.col("dst"))
    out_f = links.groupBy(F.col("src").alias("node")).agg(F.sum("frames").cast("long").alias("out_frames"))
    in_f = links.groupBy(F.col("dst").alias("node")).agg(F.sum("frames").cast("long").alias("in_frames"))
    return (scores.join(out_f, "node", "left").join(in_f, "node", "left")
            .select(F.col("node").alias("address"), "score",
                    F.coalesce("out_frames", F.lit(0)).cast("long").alias("out_frames"),
                    F.coalesce("in_frames", F.lit(0)).cast("long").alias("in_frames")))


def host_triangles(packets: DataFrame) -> DataFrame:
    """(address, peers, triangles, clustering): how many pairs of a host's peers talk to each other as well.

    Each link points from the host with fewer peers to the one with more. No host
    then has many outgoing links, however many peers it has, so comparing lists of
    them stays cheap around hubs. Every triangle is found once, at its least connected host.
    """
    shared_dir(packets.sparkSession)
    links = frame_edges(packets).where("src != dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("address"))
    peers = ends.groupBy("address").agg(F.count(F.lit(1)).alias("peers")).checkpoint()
    # One number per host that orders by peers, then by address (below 2^32).
    host = F.shiftleft("peers", 32) + F.col("address")
    ranked = (links.join(peers.select(F.col("address").alias("a"), host.alias("x")), "a")
              .join(peers.select(F.col("address").alias("b"), host.alias("y")), "b")
              .select(F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high")))
    onward = ranked.groupBy("low").agg(F.array_sort(F.collect_list("high")).alias("onward")).checkpoint()
    # Each host asks every onward peer which of its later ones that peer links to as well.
    asked = (onward.select("low", "onward", F.posexplode("onward").alias("place", "x")).where(F.col("place") + 1 < F.size("onward"))
             .select("low", "x", F.slice("onward", F.col("place") + 2, F.size("onward")).alias("later")))
    closed = (asked.join(onward.select(F.col("low").alias("x"), "onward"), "x")
              .select("low", "x", F.array_intersect("later", "onward").alias("shared")).where(F.size("shared") > 0))

    def found(host: Column, triangles: Column) -> Column:
        return F.struct(host.alias("host"), triangles.cast("long").alias("triangles"))

    n = F.size("shared")
    counts = (closed.select(F.inline(F.concat(F.array(found(F.col("low"), n), found(F.col("x"), n)),
                                              F.transform("shared", lambda y: found(y, F.lit(1))))))
              .groupBy((F.col("host") % 2**32).alias("address")).agg(F.sum("triangles").alias("triangles")))
    n = F.col("peers")
    return peers.join(counts, "address", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)).cast("long")).select(
        "address", "peers", "triangles", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)).alias("clustering"))


# ---------------------------------------------------------------- reference SQL

HOST_TRIANGLES_SQL = f"""
WITH e AS (SELECT {R.ipv4('ip_src')} AS s, {R.ipv4('ip_dst')} AS d FROM packets),
l AS (SELECT s AS a, d AS b FROM e WHERE s != d UNION SELECT d, s FROM e WHERE s != d),
p AS (SELECT a AS address, count(*) AS peers FROM l GROUP BY a),
t AS (SELECT x.a AS address, count(*) AS triangles FROM l x JOIN l y ON y.a = x.b JOIN l z ON z.a = y.b AND z.b = x.a
      WHERE x.b < y.b GROUP BY x.a)
SELECT address, peers, coalesce(triangles, 0) AS triangles,
  CASE WHEN peers > 1 THEN coalesce(triangles, 0) / (peers * (peers - 1) / 2) END AS clustering
FROM p LEFT JOIN t USING (address)
"""
