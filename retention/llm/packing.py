"""Pack token pieces into as few fixed-length sequences as possible.

How well pieces fit depends on their lengths alone, so the plan is made on the
number of pieces of each length, of which there are at most `capacity`:

1. Long lengths are cut into groups of equal cardinality and rounded up to the
   longest of their group, which leaves few sizes.
2. For these sizes a linear programme chooses how many sequences to fill with
   which combination; combinations are generated as their value is found out.
3. The actual pieces take the places of their groups, longest first.
4. What is left, and all short pieces, goes where it fits best.

The plan is a short list of runs: the n-th to m-th piece of a length go to
consecutive sequences at one offset. Every machine looks its pieces up there.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.tokens import chunk_encoder
from retention.llm.words import portions
from retention.sources.scratch import stage

#: Lengths above this share of a sequence are grouped; the number of groups.
LONG_SHARE = 0.125
GROUPS = 64
#: Pieces of one length that a task numbers at a time.
NUMBERED_TOGETHER = 500


def _most_valuable(sizes: np.ndarray, value: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pieces that fit into one sequence and are worth most, and their worth."""
    room = np.arange(capacity + 1)[:, None] - sizes[None]
    best, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        gain = np.where(room >= 0, best[room] + value, 0)
        chosen.append(gain.argmax(1))
        best = gain.max(1)
    column, left = np.zeros(len(sizes)), capacity
    for choice in reversed(chosen):
        if sizes[choice[left]] <= left and value[choice[left]] > 0:
            column[choice[left]] += 1
            left -= int(sizes[choice[left]])
    return column, float(column @ value)


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pieces of each size, number of sequences) of the best fractional packing, rounded down."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        inverse = np.linalg.inv(basis)
        value = inverse.sum(0)
        column, worth = _most_valuable(sizes, value, capacity)
        if worth <= 1 + 1e-6:
            break
        step = inverse @ column
        amounts = inverse @ demand
        ratio = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    amounts = np.floor(np.linalg.inv(basis) @ demand + 1e-9).astype(int)
    return [(basis[:, k].astype(int), int(n)) for k, n in enumerate(amounts) if n > 0]


class Plan:
    """Runs of places for pieces: (length, first piece, pieces, pieces in a row, first sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self._placed = dict.fromkeys(counts, 0)
        self._gaps: list[int] = []
        self._with_gap: dict[int, list[tuple[int, int]]] = {}
        left = dict(counts)
        self._place_long(left)
        for length in sorted(left, reverse=True):
            self._best_fit(length, left[length])

    def _put(self, length: int, pieces: int, in_row: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self._placed[length], pieces, in_row, sequence, offset))
        self._placed[length] += pieces

    def _open(self, gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not self._with_gap.get(gap):
                insort(self._gaps, gap)
            self._with_gap.setdefault(gap, []).append((sequence, count))

    def _place_long(self, left: dict[int, int]) -> None:
        lengths = np.array(sorted(n for n in left if n > LONG_SHARE * self.capacity), int)
        if not len(lengths):
            return
        pieces = np.array([left[n] for n in lengths.tolist()])
        group = (np.cumsum(pieces) - 1) * GROUPS // pieces.sum()
        numbers = np.unique(group)
        sizes = np.array([lengths[group == g].max() for g in numbers])
        demand = np.array([pieces[group == g].sum() for g in numbers])
        longest_first = [sorted(lengths[group == g].tolist(), reverse=True) for g in numbers]
        for column, count in combinations(sizes, demand, self.capacity):
            first, self.sequences = self.sequences, self.sequences + count
            partly = [(first, count, 0)]
            for g in np.repeat(np.arange(len(sizes)), column).tolist()[:0:-1]:
                partly = [part for each in partly for part in self._fill(each, left, longest_first[g])]
            for each in partly:
                longest = sorted((n for n in left if left[n] and n <= self.capacity - each[2]), reverse=True)
                for sequence, filled, offset in self._fill(each, left, longest):
                    self._open(self.capacity - offset, sequence, filled)

    def _fill(self, sequences: tuple[int, int, int], left: dict[int, int], lengths: list[int]) -> Iterator[tuple[int, int, int]]:
        """Add a piece to each of (first, count, offset) sequences, from the first of ``lengths`` on; yields the same of the result."""
        first, count, offset = sequences
        for length in lengths:
            if take := min(left[length], count):
                self._put(length, take, 1, first, offset)
                left[length] -= take
                yield first, take, offset + length
                first, count = first + take, count - take
        if count:
            yield first, count, offset

    def _best_fit(self, length: int, pieces: int) -> None:
        while pieces:
            k = bisect_left(self._gaps, length)
            if k == len(self._gaps):
                fresh = -(-pieces // (self.capacity // length))
                self._open(self.capacity, self.sequences, fresh)
                self.sequences += fresh
                continue
            gap = self._gaps[k]
            sequence, count = self._with_gap[gap].pop()
            if not self._with_gap[gap]:
                del self._gaps[k]
            in_row = min(gap // length, pieces)
            filled = min(count, pieces // in_row)
            self._put(length, filled * in_row, in_row, sequence, self.capacity - gap)
            pieces -= filled * in_row
            self._open(gap - in_row * length, sequence, filled)
            self._open(gap, sequence + filled, count - filled)


def _places(plan: Plan):
    """Column function of a length and a piece's number within it: its sequence and offset."""
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 6)
    keys = runs[:, 0] << 44 | runs[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def column(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        _, first, _, in_row, sequence, offset = runs[np.searchsorted(keys, length << 44 | number, "right") - 1].T
        row, place = np.divmod(number - first, in_row)
        return pa.StructArray.from_arrays([pa.array(sequence + row), pa.array(offset + place * length)], ["sequence_id", "offset"])

    return column


def pack(pieces: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """``pieces`` with columns ``sequence_id`` and ``offset``, none overlapping and none beyond ``capacity``.

    ``pieces`` has a column ``length`` between 1 and ``capacity``; ``keys``
    tell its rows apart. It is read more than once, so it should be stored.
    """
    spark = pieces.sparkSession
    counts = {int(n): int(c) for n, c in pieces.groupBy("length").count().collect()}
    shares = spark.createDataFrame([(n, -(-c // NUMBERED_TOGETHER)) for n, c in counts.items()], "length long, shares long")
    dealt = pieces.join(F.broadcast(shares), "length").withColumn("share", F.pmod(F.xxhash64(*keys), "shares")).drop("shares")
    before = dealt.groupBy("length", "share").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    )
    number = F.row_number().over(Window.partitionBy("length", "share").orderBy(*keys)) - 1 + F.col("before")
    numbered = dealt.join(before.drop("count"), ["length", "share"]).withColumn("number", number.cast("long"))
    place = _places(Plan(counts, capacity))("length", "number")
    return numbered.withColumn("place", place).select(*pieces.columns, "place.sequence_id", "place.offset")


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, capacity: int, markers_as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents, rows, done = batch["id"], batch["row"], 0
        for texts in portions(batch["text"].to_pylist()):
            ids, lengths = chunk_encoder(tokenizer_file, markers_as_text).encode(texts)
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(texts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = lengths - (pieces - 1) * capacity
            start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[doc])
            edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            values = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
            take = pa.array(doc + done)
            columns = [documents.take(take), rows.take(take), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), values]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "piece", "start", "length", "ids"])
            done += len(texts)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", markers_as_text: bool = True
) -> DataFrame:
    """Token ids of every whole text and ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece is the shorter one. Null
    texts are empty. Columns: ``doc_id``, ``row`` (a number for each input row,
    which tells repeated rows apart), ``piece``, ``start``, ``length`` and
    ``ids`` (little-endian uint32).
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(
        lambda batches: _cut(batches, tokenizer_file, end_id, capacity, markers_as_text), "doc_id long, row long, piece int, start long, length long, ids binary"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of `token_pieces` with the sequence and offset where each belongs."""
    pieces = stage(token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col), "pieces")
    return pack(pieces, ["row", "piece"], capacity).drop("row")
