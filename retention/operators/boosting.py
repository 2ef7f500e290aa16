"""Gradient-boosted trees on histograms, for binary labels.

Feature values are cut into at most 256 bins once and stay in memory as one byte
each. For every level of a tree, each task adds up the gradients of its rows by
node, feature and bin; the sums of a node are merged on the cluster, and only its
best split goes to the driver. Split gains and leaf values use second-order
gradients, with a unit penalty on leaf values.

Gradients are rounded to multiples of 2**-12, so that their sums are exact: the
same rows give the same trees in whatever order and partitions they come.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536
COUNTED_ROWS = 500_000
MOST_ROWS_IN_A_TASK = 4_000_000
TREES_BETWEEN_CHECKPOINTS = 20
UNIT = float(2**12)  # of gradients
CHUNK_ROWS = 2**15  # added up at a time
PAIR = float(2**26)  # holds a chunk's sum of second-order gradients, so that one number carries both sums
PENALTY = UNIT  # on squared leaf values
LEAST_WEIGHT = UNIT  # second-order gradients on each side of a split


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


# ------------------------------------------------------------------ bins


def _rounded_down(values: np.ndarray) -> np.ndarray:
    """The next lower value with 12 significant bits: few enough to count, and order is kept."""
    part, exponent = np.frexp(values)
    return np.ldexp(np.floor(part * 4096), exponent - 12)


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, place = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return values, np.bincount(place, np.concatenate([a[1], b[1]]))


def _cuts(counted: tuple[np.ndarray, np.ndarray], bins: int) -> tuple[np.ndarray, int]:
    """Lower bounds of all bins but the first, with about equally many rows to a bin, and the number of rows."""
    values, counts = counted
    rows = counts.sum()
    if len(values) <= bins:
        return values[1:], int(rows)
    level = np.floor((np.cumsum(counts) - counts) * bins / rows)
    return values[1:][np.diff(level) > 0], int(rows)


def feature_cuts(rows: DataFrame, bins: int) -> tuple[list[np.ndarray], int]:
    """The cut points of each entry of column ``x``, from all rows, and the number of rows."""

    def count(batches):
        found, waiting, held = {}, [], 0

        def add():  # many rows at a time, since each merge sorts all values found so far
            for n, values in enumerate(np.concatenate(waiting).T):
                own = np.unique(_rounded_down(values), return_counts=True)
                found[n] = _merged(found[n], own) if n in found else own

        for batch in batches:
            if batch.num_rows:
                waiting.append(_matrix(batch["x"]))
                held += batch.num_rows
            if held >= COUNTED_ROWS:
                add()
                waiting, held = [], 0
        if waiting:
            add()
        for n, (values, counts) in found.items():
            yield pa.RecordBatch.from_pydict({"n": [n], "v": [values.tobytes()], "c": [counts.astype(float).tobytes()]})

    counted = rows.select("x").mapInArrow(count, "n long, v binary, c binary").rdd
    pairs = counted.map(lambda r: (r[0], (np.frombuffer(r[1]), np.frombuffer(r[2]))))
    found = dict(pairs.reduceByKey(_merged).mapValues(lambda counted: _cuts(counted, bins)).collect())
    return [found[n][0] for n in sorted(found)], max((rows for _, rows in found.values()), default=0)


def binned_blocks(rows: DataFrame, cuts: list[np.ndarray], count: int) -> RDD:
    """(bins by feature, labels, margins) of up to ``BLOCK_ROWS`` rows each, spread evenly over the tasks."""

    def block(parts):
        x, y = (np.concatenate(p, axis=-1) for p in zip(*parts, strict=True))
        return pa.RecordBatch.from_pydict({"x": [x.tobytes()], "y": [y.tobytes()]})

    def cut(batches):
        parts, waiting = [], 0
        for batch in batches:
            values = _matrix(batch["x"]).T if batch.num_rows else np.empty((len(cuts), 0))
            x = np.stack([np.searchsorted(c, v, side="right").astype(np.uint8) for c, v in zip(cuts, values, strict=True)])
            parts.append((x, batch["y"].to_numpy(zero_copy_only=False).astype(np.uint8)))
            waiting += batch.num_rows
            if waiting >= BLOCK_ROWS:
                yield block(parts)
                parts, waiting = [], 0
        if waiting:
            yield block(parts)

    def arrays(row):
        y = np.frombuffer(row[1], np.uint8)
        return np.frombuffer(row[0], np.uint8).reshape(-1, len(y)), y, np.zeros(len(y), np.float32)

    most = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // MOST_ROWS_IN_A_TASK))
    tasks = min(most, -(-count // BLOCK_ROWS))
    return rows.mapInArrow(cut, "x binary, y binary").repartition(tasks).rdd.map(arrays)


# ------------------------------------------------------------------ trees

# A tree of depth d has 2**d - 1 inner nodes, level by level, and 2**d leaves. A branch
# that ends earlier goes on to the left through nodes without a cut.


def _place_of(x: np.ndarray, feature: list[int], cut: list, levels: int) -> np.ndarray:
    """The place, from the left, of each row (a column of ``x``) among the nodes after ``levels`` levels."""
    place = np.zeros(x.shape[1], np.uint8)
    inside = {0: np.ones(x.shape[1], bool)}
    for _ in range(levels):
        place += place
        following = {}
        for node, rows in inside.items():
            if cut[node] is not None:
                right = x[feature[node]] >= cut[node]
                right &= rows
                place += right
                following[2 * node + 1], following[2 * node + 2] = rows ^ right, right
        inside = following
    return place


def _best_split(sums: np.ndarray, widths: list[int]) -> tuple | None:
    """(feature, bin that the right side begins with, sums of the left side, of the right side), or None if none gains."""
    best, found, start = 1e-6 * UNIT, None, 0
    for n, width in enumerate(widths):
        left = np.cumsum(sums[:, start : start + width], axis=1)
        start += width
        total, left = left[:, -1:], left[:, :-1]
        right = total - left
        gain = left[0] ** 2 / (left[1] + PENALTY) + right[0] ** 2 / (right[1] + PENALTY) - total[0] ** 2 / (total[1] + PENALTY)
        gain[(left[1] < LEAST_WEIGHT) | (right[1] < LEAST_WEIGHT)] = 0
        if width > 1 and gain.max() > best:
            at = int(gain.argmax())
            best, found = gain[at], (n, at + 1, tuple(left[:, at].tolist()), tuple(right[:, at].tolist()))
    return found


def _splits(blocks: RDD, feature: list[int], cut: list, level: int, nodes: list[int], widths: list[int]) -> dict:
    """The best split of each of ``nodes``, which are all on one level."""
    first = np.full(2**level, len(nodes) * 256)
    first[np.array(nodes) - (2**level - 1)] = np.arange(len(nodes)) * 256

    def add_up(parts):
        sums, places = np.zeros((len(nodes), 2, sum(widths))), np.empty(CHUNK_ROWS, np.intp)
        for x, y, margin in parts:
            start = first.take(_place_of(x, feature, cut, level))
            p = 1 / (1 + np.exp(-margin))
            pairs = np.rint((p - y) * UNIT).astype(float) * PAIR + np.rint(p * (1 - p) * UNIT)
            for at in range(0, len(y), CHUNK_ROWS):
                chunk, own = slice(at, at + CHUNK_ROWS), 0
                begin, weights = start[chunk], pairs[chunk]
                for values, width in zip(x[:, chunk], widths, strict=True):
                    place = np.add(begin, values, out=places[: len(begin)])  # in memory that is used again, for speed
                    found = np.bincount(place, weights, 256 * (len(nodes) + 1)).reshape(-1, 256)[:-1, :width]
                    gradient = np.floor(found / PAIR)
                    sums[:, 0, own : own + width] += gradient
                    sums[:, 1, own : own + width] += found - gradient * PAIR
                    own += width
        return zip(nodes, sums, strict=True)

    merged, tasks = blocks.mapPartitions(add_up), blocks.getNumPartitions()
    if tasks > 1:
        merged = merged.reduceByKey(np.add, min(len(nodes), tasks))
    return dict(merged.mapValues(lambda sums: _best_split(sums, widths)).collect())


def _grown_tree(blocks: RDD, widths: list[int], depth: int, rate: float) -> tuple[list[int], list, list[float]]:
    """(feature and first bin of the right side of each inner node, value of each leaf)."""
    feature, cut, value = [0] * (2**depth - 1), [None] * (2**depth - 1), [0.0] * (2 ** (depth + 1) - 1)
    nodes = [0]
    for level in range(depth):
        splits = _splits(blocks, feature, cut, level, nodes, widths) if nodes else {}
        nodes = []
        for node in range(2**level - 1, 2 ** (level + 1) - 1):
            if split := splits.get(node):
                feature[node], cut[node], *sides = split
                for child, (gradient, weight) in enumerate(sides, 2 * node + 1):
                    value[child] = -rate * gradient / (weight + PENALTY)
                    nodes.append(child)
            else:
                value[2 * node + 1] = value[node]
    return feature, cut, value[2**depth - 1 :]


def _with_tree(blocks: RDD, tree: tuple[list[int], list, list[float]], depth: int) -> RDD:
    feature, cut, value = tree

    def add(block):
        x, y, margin = block
        return x, y, margin + np.array(value, np.float32).take(_place_of(x, feature, cut, depth))

    return blocks.map(add)


class BoostedTrees(Estimator):
    """Learns ``trees`` trees of the given depth from a vector column and a column of labels 0 and 1."""

    def __init__(self, features: str, label: str, trees: int, depth: int, rate: float, bins: int):
        super().__init__()
        if not 2 <= bins <= 256:
            raise ValueError(f"bins must be between 2 and 256, not {bins}")
        self.features, self.label, self.trees, self.depth, self.rate, self.bins = features, label, trees, depth, rate, bins

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        rows = dataset.select(vector_to_array(self.features).alias("x"), F.col(self.label).cast("double").alias("y"))
        cuts, count = feature_cuts(rows, self.bins)
        if not count:
            raise ValueError("no rows to learn from")
        widths = [len(c) + 1 for c in cuts]
        blocks = binned_blocks(rows, cuts, count).persist(StorageLevel.MEMORY_AND_DISK)
        shared = blocks.context.getCheckpointDir() is not None
        trees, before = [], None
        for n in range(1, self.trees + 1):
            feature, cut, value = tree = _grown_tree(blocks, widths, self.depth, self.rate)
            trees.append([feature, [c and float(cuts[f][c - 1]) for f, c in zip(feature, cut, strict=True)], value])
            if before:
                before.unpersist()
            if n < self.trees:
                before, blocks = blocks, _with_tree(blocks, tree, self.depth).persist(StorageLevel.MEMORY_AND_DISK)
                if n % TREES_BETWEEN_CHECKPOINTS == 0:  # else a task would carry the steps of all trees so far
                    blocks.checkpoint() if shared else blocks.localCheckpoint()
        blocks.unpersist()
        return BoostedTreesModel()._set(features=self.features, trees=trees)


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (of labels 0 and 1, a vector) and ``prediction``."""

    features = Param(Params._dummy(), "features", "vector column")
    trees = Param(Params._dummy(), "trees", "features and bounds of inner nodes and values of leaves, for each tree")

    def first_trees(self, count: int) -> BoostedTreesModel:
        """The model as it was after its first ``count`` trees."""
        return self.copy({self.trees: self.getOrDefault(self.trees)[:count]})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)

        @F.arrow_udf("double")
        def chance(vectors: pa.Array) -> pa.Array:
            margin = np.zeros(len(vectors))
            if len(vectors):
                x = np.ascontiguousarray(_matrix(vectors).T)
                for feature, bound, value in trees:
                    margin += np.array(value).take(_place_of(x, feature, bound, len(value).bit_length() - 1))
            return pa.array(1 / (1 + np.exp(-margin)))

        p = F.col("_chance")
        scored = dataset.withColumn("_chance", chance(vector_to_array(self.getOrDefault(self.features))))
        return scored.withColumns(
            {"probability": array_to_vector(F.array(1 - p, p)), "prediction": (p > 0.5).cast("double")}
        ).drop("_chance")
