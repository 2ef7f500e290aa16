"""Find and remove benchmark passages in training texts.

The benchmark's word windows form a hash set that every task holds; texts are
scanned window by window and hits are verified word by word. A benchmark too
large for one set is worked off in several passes, each with a bounded set.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.words import BORDER, NORMAL, coded, portions, words_of
from retention.sources.scratch import stage

WINDOW_WORDS = 10
#: Benchmark words whose windows one task holds at a time (about 100 bytes each).
PASS_WORDS = 1_000_000
ELISION = " … "
FINDINGS = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<bigint>>"
_WORD = re.compile(rb"[^ ]+")


class Passages:
    """Hash set of the word windows of benchmark items; items with fewer words form one window."""

    def __init__(self, items: list[tuple[int, bytes]], window_words: int):
        self.vocabulary: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            length = min(window_words, len(codes))
            for k in range(len(codes) - length + 1 if codes else 0):
                by_length.setdefault(length, {}).setdefault(tuple(codes[k : k + length]), set()).add(item)
        self.tables = [self._table(length, windows) for length, windows in by_length.items()]

    @staticmethod
    def _table(length: int, windows: dict[tuple[int, ...], set[int]]) -> tuple:
        codes, items = np.array(list(windows), np.int64), [sorted(found) for found in windows.values()]
        random = np.random.default_rng(length)
        while True:
            factors = random.integers(1, 2**62, length).astype(np.uint64) | np.uint64(1)
            keys = (codes.astype(np.uint64) * factors).sum(1)
            order = np.argsort(keys)
            if len(np.unique(keys)) == len(keys):
                return length, factors, keys[order], codes[order], [items[k] for k in order]

    def scan(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set[int]]]:
        """For each text: number of words, word spans [first, last) inside windows, items found."""
        codes = coded(texts, self.vocabulary)
        ends = np.flatnonzero(codes == BORDER)
        starts = np.concatenate([[0], ends[:-1] + 1])
        found: list[tuple[int, list[tuple[int, int]], set[int]]] = [(int(n), [], set()) for n in ends - starts]
        known = np.concatenate([[0], np.cumsum(codes >= 0)])
        hit = np.zeros(len(codes) + 1, np.int64)
        for length, factors, keys, windows, items in self.tables:
            at = np.flatnonzero(known[length:] - known[: max(len(known) - length, 0)] == length)
            key = np.zeros(len(at), np.uint64)
            for k in range(length):
                key += codes[at + k].astype(np.uint64) * factors[k]
            row = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            same = keys[row] == key
            at, row = at[same], row[same]
            for k in range(length):
                same = codes[at + k] == windows[row, k]
                at, row = at[same], row[same]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + length, -1)
            pairs = np.unique(np.stack([np.searchsorted(ends, at), row]), axis=1)
            for text, window in pairs.T.tolist():
                found[text][2].update(items[window])
        inside = np.diff(np.concatenate([[0], np.cumsum(hit) > 0, [0]]).astype(np.int8))
        for first, last in zip(np.flatnonzero(inside == 1).tolist(), np.flatnonzero(inside == -1).tolist(), strict=True):
            text = int(np.searchsorted(ends, first))
            found[text][1].append((first - int(starts[text]), last - int(starts[text])))
        return found


def passes(benchmark: DataFrame, id_col: str, text_col: str, window_words: int, pass_words: int) -> Iterator[Passages]:
    """The benchmark's windows in sets of about ``pass_words`` words; one empty set if it has none."""
    held, size, made = [], 0, 0
    for item, text in benchmark.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).toLocalIterator():
        if item is not None and text:
            held.append((item, bytes(text)))
            size += len(words_of(text))
        if size >= pass_words:
            yield Passages(held, window_words)
            held, size, made = [], 0, made + 1
    if held or not made:
        yield Passages(held, window_words)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scanner(passages: Passages):
    @F.arrow_udf(FINDINGS)
    def column(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows, earlier = [], before.to_pylist()
        for portion in portions(texts.to_pylist()):
            for n_words, spans, items in passages.scan(portion):
                old = earlier[len(rows)]
                if old and old["items"]:
                    spans = _merged(spans + [(s["first"], s["last"]) for s in old["spans"]])
                    items = items | set(old["items"])
                rows.append({"n_words": n_words, "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(items)})
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.int64()))]))

    return column


def _with_findings(docs: DataFrame, sets: Iterable[Passages], text_col: str, column: str) -> DataFrame:
    docs = docs.withColumn(column, F.lit(None).cast(FINDINGS))
    for n, passages in enumerate(sets):
        docs = stage(docs, "findings") if n else docs
        docs = docs.withColumn(column, _scanner(passages)(F.col(text_col).cast("binary"), column))
    return docs


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_words: int = PASS_WORDS,
) -> DataFrame:
    """``docs`` with a column ``findings`` (replaced if there is one).

    It holds the number of words, the word spans [first, last) that lie in any
    occurrence of a benchmark window, and the sorted ids of the items found.
    Null and empty texts have no words; items without an id or words match
    nothing; repeated rows are scanned like others.
    """
    return _with_findings(docs, passes(benchmark, item_col, item_text_col, window_words, pass_words), text_col, "findings")


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> str | None:
    """``text`` with each span of words replaced by an elision mark, which keeps the sides apart; None if no word is left."""
    words = [m.span() for m in _WORD.finditer(text.translate(NORMAL))]
    parts, done = [], 0
    for first, last in spans:
        parts.append(text[done : words[first][0]])
        done = words[last - 1][1]
    parts.append(text[done:])
    if not any(set(words_of(part)) - {ELISION.strip().encode()} for part in parts):
        return None
    return ELISION.join(part.decode(errors="replace").strip() for part in parts).strip()


def _cutter(passages: Passages):
    """Column function of a text: whether it has passages, and what is left of it."""

    @F.arrow_udf("struct<hit:boolean,left:string>")
    def column(texts: pa.Array) -> pa.Array:
        rows = []
        for portion in portions(texts.to_pylist()):
            found = passages.scan(portion)
            rows += [{"hit": bool(spans), "left": cut_spans(text, spans) if spans else None} for text, (_, spans, _) in zip(portion, found, strict=True)]
        return pa.array(rows, pa.struct([("hit", pa.bool_()), ("left", pa.string())]))

    return column.asNondeterministic()  # so that the condition on it does not run it again


def _cut_found(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What `_cutter` gives, from spans found before."""
    rows = []
    for text, found in zip(texts, spans, strict=True):
        places = [(s["first"], s["last"]) for s in found.as_py() or ()]
        rows.append({"hit": bool(places), "left": cut_spans(text.as_py(), places) if places else None})
    return pa.array(rows, pa.struct([("hit", pa.bool_()), ("left", pa.string())]))


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_words: int = PASS_WORDS,
) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts; texts of nothing else go.

    All other rows, texts and columns stay as they are, null and empty texts too.
    Where the benchmark takes several passes, texts are cut after the last,
    since passages may overlap.
    """
    columns, passages = docs.columns, "passages"
    while passages.lower() in map(str.lower, columns):
        passages += "_"
    sets = passes(benchmark, item_col, item_text_col, window_words, pass_words)
    first, second = next(sets), next(sets, None)
    text = F.col(text_col).cast("binary")
    if second is None:
        cut = docs.withColumn(passages, _cutter(first)(text))
    else:
        found = stage(_with_findings(docs, chain([first, second], sets), text_col, passages), "findings")
        cut = found.withColumn(passages, F.arrow_udf(_cut_found, "struct<hit:boolean,left:string>").asNondeterministic()(text, f"{passages}.spans"))
    cut = cut.where(~F.col(f"{passages}.hit") | F.col(f"{passages}.left").isNotNull())
    return cut.withColumn(text_col, F.when(F.col(f"{passages}.hit"), F.col(f"{passages}.left")).otherwise(F.col(text_col))).select(columns)
