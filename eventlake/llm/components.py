"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.stored import release, stored


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per node of ``links``: ``node`` and ``root``, the least node of its connected group.

    Stars are contracted in turn: first every node links its larger neighbours to
    the least one, then its smaller ones. Long chains halve at each round, so the
    rounds follow the logarithm of their length. Each round is written to the shared
    folder in place of the one before; the result is a stored table that the caller
    may release. A link of a node with itself adds that node as a group of its own.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    groups = state = None
    while True:
        contracted = _contract(_contract(edges, larger=True), larger=False).distinct()
        before, groups = groups, stored(contracted.withColumnsRenamed({"high": "node", "low": "root"}), "groups")
        if before is not None:
            release(before)
        found = groups.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if found == state:
            return groups
        edges, state = groups.withColumnsRenamed({"node": "high", "root": "low"}), found


def join_groups(parts: DataFrame | None, links: DataFrame) -> DataFrame:
    """The groups ``parts`` after ``links`` joined some of them; tables that the result replaces are released."""
    if parts is not None and links.isEmpty():
        release(links)
        return parts
    # The groups found so far stand for the links that made them.
    known = links if parts is None else links.unionByName(parts.select(F.col("root").alias("a"), F.col("node").alias("b")))
    groups = connected_groups(known, "a", "b")
    release(links, *([] if parts is None else [parts]))
    return groups


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node among it and all (or those) neighbours."""
    out = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        out = out.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    # One partial minimum for each node and task, however many neighbours a node has.
    least = out.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    joined = out.join(least, "node")
    if larger:
        moved = joined.where("other >= node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved
