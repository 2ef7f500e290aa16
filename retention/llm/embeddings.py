"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order of
nearness. Vectors pointing in nearly the same direction share most of them, so
only vectors that share at least two pivots are compared: an inverted list per
pivot brings its vectors together, a second pivot narrows the list, and the
cosine in double precision decides. Every vector is indexed; the number of
pivots grows with the square root of the table, which keeps both the lists and
the search for the nearest pivots short. Pivots are sampled vectors that lie
apart, filled up with random directions: were many of them in one dense group,
its members would order them by their own noise and share hardly any.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.links import components, forest, in_blocks
from retention.sources.scratch import stage

NEAREST = 8
#: Up to this many vectors get ``NEAREST`` pivots each, and one more for each tenfold.
NEAREST_ROWS = 100_000
PIVOTS_PER_ROOT = 4
#: Sampled vectors with a higher cosine than this to a pivot don't become pivots.
PIVOT_COSINE = 0.8
#: Pairs of vectors compared at a time.
PAIRS = 1_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spread_pivots(sample: np.ndarray) -> np.ndarray:
    """As many unit vectors as in ``sample``: those of it that lie apart, then random directions."""
    unit, free, kept = _unit(sample), np.ones(len(sample), bool), []
    for k in range(len(unit)):
        if free[k]:
            kept.append(k)
            free &= unit @ unit[k] <= PIVOT_COSINE
    directions = np.random.default_rng(sample.shape[1]).normal(size=(len(unit) - len(kept), unit.shape[1]))
    return np.concatenate([unit[kept], _unit(directions)])


def pivots_of_each(count: int) -> int:
    """How many nearest pivots describe a vector in a table of ``count``.

    The more pivots there are, the fewer of the nearest do two vectors share.
    With this many, about 96 of 100 pairs at a cosine of 0.9 share two, from
    100,000 vectors to a thousand million (random directions of length 64).
    """
    return NEAREST + max(0, math.ceil(math.log10(max(count, 1) / NEAREST_ROWS)))


def _nearest(pivots: dict[int, np.ndarray], nearest: int):
    """Column function: the numbers of a vector's nearest pivots, nearest first.

    Lengths of which there are hardly any vectors have too few pivots of their
    own; their vectors all get the same two, and so are compared with each other.
    """

    @F.arrow_udf("array<int>")
    def column(vectors: pa.Array) -> pa.Array:
        sizes = np.asarray(vectors.value_lengths())
        flat, starts = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
        out = np.empty(len(vectors), object)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            own = pivots.get(int(size), np.zeros((0, size)))
            if len(own) < nearest:
                for row in rows:
                    out[row] = [-2 * size, -2 * size - 1]
                continue
            for part in np.array_split(rows, len(rows) // 4096 + 1):
                near = _unit(flat[starts[part][:, None] + np.arange(size)].astype(np.float64)) @ own.T
                best = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
                order = np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable")
                for row, numbers in zip(part, np.take_along_axis(best, order, 1).tolist(), strict=True):
                    out[row] = numbers
        return pa.array(out.tolist(), pa.list_(pa.int32()))

    return column


def list_links(frame: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links among the vectors of one pivot's list: for each linked vector how many, and the smallest number it reaches.

    A pair may share many pivots; it counts only in the list of the two with the smallest numbers.
    """
    pivot, across = frame["pivot"].iloc[0], frame["low"].iloc[0] != frame["high"].iloc[0]
    ids, copies, block = (frame[c].to_numpy() for c in ("number", "copies", "block"))
    shared = np.sort(np.stack(frame["nearest"].to_numpy()), axis=1)
    vectors = _unit(np.stack(frame["vector"].to_numpy()).astype(np.float64))
    row, place = np.nonzero(shared > pivot)
    order = np.argsort(shared[row, place], kind="stable")
    row, second = row[order], shared[row, place][order]
    links, left, right = np.zeros(len(frame), np.int64), [], []
    for rows, others in zip(*(np.split(x, np.flatnonzero(np.diff(second)) + 1) for x in (row, second)), strict=True):
        if len(rows) < 2:
            continue
        step = max(1, PAIRS // len(rows))
        for start in range(0, len(rows), step):
            a, b = np.nonzero(np.triu(vectors[rows[start : start + step]] @ vectors[rows[start:]].T >= least_cosine, 1))
            a, b = rows[start + a], rows[start + b]
            in_both = (shared[a][:, :, None] == shared[b][:, None, :]).any(2)
            first_here = ~(in_both & (shared[a] < others[0]) & (shared[a] != pivot)).any(1)
            keep = first_here & (block[a] != block[b]) if across else first_here
            a, b = a[keep], b[keep]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            members, roots = forest(ids[a], ids[b])
            left.append(members)
            right.append(roots)
    reached = dict(zip(*forest(np.concatenate(left), np.concatenate(right)), strict=True)) if left else {}
    linked = np.flatnonzero(links)
    return pd.DataFrame({"a": ids[linked], "b": [reached[i] for i in ids[linked].tolist()], "links": links[linked]})


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9
) -> DataFrame:
    """Links and group of every row: id, ``n_links``, ``component_id``, ``kept``.

    Rows are linked when their cosine is at least ``least_cosine``; each row
    counts, so a repeated row links with its copies, and different vectors under
    one id have links of their own. ``component_id`` is the
    smallest id reachable over links, the row's own included, and ``kept``
    marks the rows that bear it. Vectors that are null, empty or zero or hold
    null or non-finite components link with nothing, and neither do vectors of
    different lengths or rows without an id.
    """
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable & F.col(id_col).isNotNull(), F.col(vector_col)).alias("vector"))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stage(classes.withColumn("number", F.monotonically_increasing_id()), "vectors")
    count = distinct.count()
    nearest = pivots_of_each(count)
    wanted = max(nearest, math.ceil(PIVOTS_PER_ROOT * math.sqrt(count)))
    by_size: dict[int, list[list[float]]] = {}
    for (vector,) in distinct.orderBy(F.xxhash64("first_id"), "first_id", "vector").limit(wanted).select("vector").collect():
        by_size.setdefault(len(vector), []).append(vector)
    pivots = {size: spread_pivots(np.array(own, np.float64)) for size, own in by_size.items()}
    listed = distinct.drop("first_id").withColumn("nearest", _nearest(pivots, nearest)("vector")).withColumn("pivot", F.explode("nearest")).withColumn("size", F.size("vector"))
    average = max(64, count * nearest // wanted)
    found = stage(
        in_blocks(listed, ["size", "pivot"], "number", average)
        .repartition("size", "pivot", "low", "high")  # else all blocks of a pivot would stay in the task of their join
        .groupBy("size", "pivot", "low", "high")
        .applyInPandas(lambda frame: list_links(frame, least_cosine), "a long, b long, links long"),
        "vector-links",
    )
    groups = components(found.select("a", "b")).withColumnRenamed("node", "number")
    counted = found.groupBy(F.col("a").alias("number")).agg(F.sum("links").alias("links"))
    linked = stage(distinct.join(counted, "number", "left").join(groups, "number", "left").withColumn("component", F.coalesce("component", "number")), "linked-vectors")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    classes = linked.join(smallest, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.col("smallest_id").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
