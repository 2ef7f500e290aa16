"""From links between rows to groups of linked rows, with no group in one task.

`in_blocks` deals the members of a shared key out so that all pairs of members
meet somewhere while no task sees more than two blocks of them, however many
rows share the key. `forest` boils the links that a task finds down to one row
per member, so that a dense group never leaves the task as all its pairs.
`components` joins those rows into the connected groups of the whole table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.sources.scratch import stage


def in_blocks(rows: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """``rows`` with columns ``block``, ``low`` and ``high``.

    All pairs of rows with equal ``keys`` meet in exactly one group of
    (keys, low, high): rows of the same block where low = high, rows of the two
    different blocks elsewhere. A group holds about twice ``block_rows`` rows at most.
    """
    large = rows.groupBy(keys).count().where(F.col("count") > block_rows)
    blocks = F.ceil(F.coalesce(F.col("count"), F.lit(1)) / F.lit(block_rows)).cast("int")
    return (
        rows.join(large, keys, "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("count", "blocks", "other")
    )


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(members, smallest member that each reaches) of the links left[i] - right[i]."""
    members, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = places[: len(left)], places[len(left) :]
    root = np.arange(len(members))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if np.array_equal(new, root):
            return members, members[root]
        root = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (two long columns ``a``, ``b``): node, component.

    The component is its smallest node. Nodes without a link to another node
    are left out, and so are links with a null end. Each round points all
    neighbours of a node to the smallest of them, first the larger ones, then
    the smaller ones, until every node points straight to its component; the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = mark
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        edges = stage(
            smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v"))).distinct(),
            "links",
        )
