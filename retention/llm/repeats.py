"""Passages that documents repeat from other documents, found by induced suffix sorting.

Only sampled suffixes are sorted by their text. The sample is chosen by content:
of all short grams in a window of ``length`` bytes, the one with the least hash
is the window's anchor, so equal windows have equal anchors wherever they stand.
Spark brings the suffixes that start with the same gram together and sorts them,
on disk where they exceed memory. All other suffixes are induced from these, one
byte further to the left at a time: suffixes that are in order stay in order when
they are dealt out by the byte before them, and the length of the prefix that two
of them share is one more than the least among those between them before. Where
suffixes share ``length`` bytes, all but those of the first document are repeats.

Repeats within a portion of texts are settled before the exchange, so a passage
that very many documents share is sent once per portion, not once per document.
The suffixes take several times the texts' space, so they are sorted in parts, one
after the other, and each part's files are freed before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.words import portions
from retention.sources.scratch import shuffles_freed, stage

GRAM = 12
#: Sorted suffixes after which a task induces the others, at the next change of the gram.
SORTED_TOGETHER = 400_000
_ROWS = 50_000
_MIX = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_LAST = 2**63 - 1
_PLACE = np.dtype([("order", "<i8"), ("document", "<i8"), ("check", "<u4"), ("anchor", "<u4"), ("nearest", "u1"), ("farthest", "u1")])


def _anchors(text: np.ndarray, length: int) -> np.ndarray:
    """Hash (upper half) and place (lower half) of the anchor of each window of ``length`` bytes: the leftmost of its grams with the least hash."""
    parts = text.astype(np.uint64)
    for bits in (8, 16, 32):
        parts = parts[: -(bits // 8)] | parts[bits // 8 :] << np.uint64(bits)
    hashes = parts[: len(text) - GRAM + 1] * _MIX[0]
    hashes ^= (parts[GRAM - 8 :] * _MIX[1]) >> np.uint64(7)
    hashes *= _MIX[2]
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    wide, width = 1, length - GRAM + 1
    while 2 * wide <= width:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    last = width - wide
    return np.minimum(least[: len(least) - last], least[last:])


def _suffixes(texts: list[bytes], order: np.ndarray, document: np.ndarray, check: np.ndarray, length: int, part: int = 0, parts: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchored suffixes, which of them are settled) of some texts, for one of ``parts`` shares of all grams.

    A suffix is a row of bytes: ``length`` from the anchor on, those before the
    anchor from the nearest to the farthest, and its place. Bytes that belong to
    no window of the anchor are zero.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    reach = length - GRAM
    if not len(texts) or sizes.max() < length:
        return
    padded = np.frombuffer(bytes(reach) + b"".join(texts) + bytes(length), np.uint8)
    anchors = _anchors(padded[reach:-length], length)
    counts = np.maximum(sizes - length + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(ends - sizes - np.cumsum(counts) + counts, counts)
    at = (anchors[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    own = (anchors[starts[first]] >> np.uint64(32)) % np.uint64(parts) == part
    first, last = first[own], last[own]
    anchor, farthest, nearest = at[first], at[first] - starts[first], at[first] - starts[last]
    text = np.searchsorted(ends, anchor, "right")
    place = np.zeros(len(anchor), _PLACE)
    place["order"], place["document"], place["check"] = order[text], document[text], check[text]
    place["anchor"], place["nearest"], place["farthest"] = anchor - (ends - sizes)[text], nearest, farthest
    around = np.lib.stride_tricks.sliding_window_view(padded, reach + length)
    rows = np.empty((len(anchor), reach + length), np.uint8)
    for k in range(0, len(anchor), _ROWS):
        some = slice(k, k + _ROWS)
        both = around[anchor[some]]
        rows[some, :length] = both[:, reach:] * (np.arange(length) < length - nearest[some, None])
        rows[some, length:] = both[:, reach - 1 :: -1] * (np.arange(reach) < farthest[some, None])
    settled = _copies(rows, place)
    yield np.concatenate([rows, place.view(np.uint8).reshape(len(place), -1)], 1), settled


def _copies(rows: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Rows that have the same bytes and windows as a row of an earlier document."""
    words = np.zeros((len(rows), -(-(rows.shape[1] + 2) // 8) * 8), np.uint8)
    words[:, : rows.shape[1]] = rows
    words[:, rows.shape[1]], words[:, rows.shape[1] + 1] = place["nearest"], place["farthest"]
    factors = np.random.default_rng(rows.shape[1]).integers(1, 2**63, words.shape[1] // 8, np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = words.view(np.uint64)
    hashes = ((mixed ^ mixed >> np.uint64(31)) * factors).sum(1)
    ranked = np.lexsort([place["order"], hashes])
    starts = np.flatnonzero(np.append(True, hashes[ranked[1:]] != hashes[ranked[:-1]]))
    leader = np.empty(len(rows), np.int64)
    leader[ranked] = np.repeat(ranked[starts], np.diff(np.append(starts, len(ranked))))
    copies = np.flatnonzero(place["order"] > place["order"][leader])
    same = (words[copies] == words[leader[copies]]).all(1)
    settled = np.zeros(len(rows), bool)
    settled[copies[same]] = True
    return settled


def induced_repeats(rows: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(nearest, farthest) repeated window of each sorted suffix, as distances of its start from the anchor; -1 for none."""
    nearest, farthest = np.full(len(rows), -1), np.full(len(rows), -1)
    differ = rows[1:, :length] != rows[:-1, :length]
    shared = np.append(0, np.where(differ.any(1), differ.argmax(1), length)) if len(rows) else np.zeros(0, np.int64)
    gram = np.cumsum(shared < GRAM)
    keep = np.flatnonzero(np.bincount(gram)[gram] > 1)
    suffixes, shared = keep, shared[keep]
    for distance in range(length - GRAM + 1):
        if distance:
            left = np.flatnonzero(place["farthest"][suffixes] >= distance)
            dealt = gram[suffixes[left]] * 256 + rows[suffixes[left], length + distance - 1]
            ranked = np.argsort(dealt, kind="stable")
            left, dealt = left[ranked], dealt[ranked]
            together = dealt[1:] == dealt[:-1]
            between = np.stack([np.where(together, left[:-1] + 1, left[1:]), left[1:] + 1], 1).ravel()
            least = np.minimum.reduceat(np.append(shared, 0), between)[::2] if len(between) else np.zeros(0, np.int64)
            suffixes, shared = suffixes[left], np.append(0, np.where(together, least + 1, 0))[: len(left)]
        if len(suffixes) < 2:
            break
        starts = np.flatnonzero(shared < length)
        whole = place["nearest"][suffixes] <= distance
        order = np.where(whole, place["order"][suffixes], _LAST)
        first = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.append(starts, len(suffixes))))
        repeated = suffixes[whole & (order > first)]
        farthest[repeated] = distance
        nearest[repeated] = np.where(nearest[repeated] < 0, distance, nearest[repeated])
    return nearest, farthest


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of documents, from sorted suffixes."""
    held: list[np.ndarray] = []

    def found(rows: np.ndarray, settled: bool) -> pa.RecordBatch:
        place = rows[:, 2 * length - GRAM :].copy().view(_PLACE).ravel()
        nearest, farthest = (place["nearest"].astype(int), place["farthest"].astype(int)) if settled else induced_repeats(rows, place, length)
        hit = np.flatnonzero(farthest >= 0)
        place, anchor = place[hit], place["anchor"][hit].astype(np.int64)
        columns = [place["document"], place["check"].astype(np.int64), anchor - farthest[hit], anchor - nearest[hit] + length]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["document", "check", "start", "end"])

    for batch in batches:
        settled = batch["settled"].to_numpy(zero_copy_only=False)
        rows = np.frombuffer(b"".join(batch["suffix"].to_pylist()), np.uint8).reshape(len(batch), -1)
        if settled.any():
            yield found(rows[settled], True)
        held.append(rows[~settled])
        if sum(map(len, held)) >= SORTED_TOGETHER:
            rows = np.concatenate(held)
            cuts = np.flatnonzero((rows[1:, :GRAM] != rows[:-1, :GRAM]).any(1)) + 1
            if len(cuts):
                yield found(rows[: cuts[-1]], False)
                rows = rows[cuts[-1] :].copy()
            held = [rows]
    if held:
        yield found(np.concatenate(held), False)


def _joined(stretches: pa.Array) -> pa.Array:
    """Overlapping and touching stretches as one, in order."""
    rows = []
    for own in stretches.to_pylist():
        joined: list[dict] = []
        for s in sorted(own or [], key=lambda s: s["start"]):
            if joined and s["start"] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], s["end"])
            else:
                joined.append(s)
        rows.append(joined)
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def without(text: str, stretches: str) -> Column:
    """The bytes of column ``text`` without those that column ``stretches`` covers."""

    @F.arrow_udf("binary")
    def rest(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for data, own in zip(texts.to_pylist(), stretches.to_pylist(), strict=True):
            ends = [0, *(s["end"] for s in own)]
            rows.append(b"".join(data[a:b] for a, b in zip(ends, [*(s["start"] for s in own), len(data)], strict=True)))
        return pa.array(rows, pa.binary())

    return rest(text, stretches)


def _own(id_col: str, text: Column) -> list[Column]:
    return [F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text)).alias("document"), F.crc32(text).alias("check")]


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, parts: int = 3) -> DataFrame:
    """``docs`` with ``utf8`` (the text's bytes) and ``repeats``: the stretches, as byte offsets, to cut out.

    A byte belongs to a repeat if a string of ``length`` bytes (up to 200) covers
    it that also starts in a document with a smaller id. Strings end with their
    document, and repeats within one document, or in documents with equal ids,
    don't count. Documents without an id come after all others and take nothing
    from each other. Null texts are empty. Ids must fit a long. Columns of the
    same names as the new ones are replaced. More ``parts`` need less disk at a time, and
    another pass over the texts each.
    """

    def suffixes(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, done = [batch[c].to_numpy(zero_copy_only=False) for c in ("order", "document", "check")], 0
            for texts in portions(batch["text"].to_pylist()):
                for rows, settled in _suffixes(texts, *(c[done : done + len(texts)] for c in columns), length, part, parts):
                    rows[settled, :8] = rows[settled, 8 - _PLACE.itemsize : 16 - _PLACE.itemsize]  # the document, which spreads them over all tasks
                    for k in range(0, len(rows), _ROWS):
                        data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows[k : k + _ROWS]), [None, pa.py_buffer(rows[k : k + _ROWS].tobytes())])
                        yield pa.RecordBatch.from_arrays([data.cast(pa.binary()), pa.array(settled[k : k + _ROWS])], ["suffix", "settled"])
                done += len(texts)

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("order"), *_own(id_col, text), text.alias("text"))

    def stretches(part: int) -> DataFrame:
        found = keyed.mapInArrow(lambda batches: suffixes(batches, part), "suffix binary, settled boolean")
        in_order = found.repartition(F.substring("suffix", 1, GRAM)).sortWithinPartitions("suffix")
        return stage(in_order.mapInArrow(lambda batches: _stretches(batches, length), "document long, check long, start long, end long"), "repeats")

    with shuffles_freed(docs.sparkSession):
        all_stretches = reduce(DataFrame.union, [stretches(part) for part in range(parts)])
    by_document = all_stretches.groupBy("document", "check").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    document, check = _own(id_col, text)
    joined = F.arrow_udf(_joined, "array<struct<start:long,end:long>>")
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("utf8", "repeats"))).alias("row"), text.alias("utf8"), document, check)
    return rows.join(by_document, ["document", "check"], "left").select("row.*", "utf8", joined("found").alias("repeats"))
