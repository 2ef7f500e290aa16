"""Near-duplicate texts by SimHash fingerprints, searched with pigeonring filtering.

A fingerprint has 64 bits; two texts are linked when at most ``max_bits`` of
them differ. The bits are cut into ``max_bits + 1`` segments laid out as a
ring. If two fingerprints differ in at most ``max_bits`` bits, then from some
segment on every chain of 1, 2, 3, ... consecutive segments stays within its
share of the differences, which is 0, 1, 2, ... bits. So candidates meet on
one equal segment, chains prune them, and only survivors get the full check.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.links import components, forest, in_blocks
from retention.sources.scratch import stage

SEED = 42
#: Fingerprints compared by one task at a time, on average.
TASK_ROWS = 2_000
#: Fingerprints with one equal segment that a task holds as one block.
BLOCK_ROWS = 1_024
_HASHES = 65_536


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of UTF-8 bytes: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    ones = sum(
        np.unpackbits(hashes[k : k + _HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for k in range(0, len(hashes), _HASHES)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text, shingle_words: int = 4):
    """Column of SimHash fingerprints (as signed long) of a text column; null and empty texts give 0."""

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return column(F.col(text).cast("binary"))


def segments(parts: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of each of ``parts`` segments of 64 bits."""
    edges = [64 * k // parts for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def chain_masks(parts: int) -> np.ndarray:
    """masks[s, n]: the bits of the n + 1 segments from segment s on, around the ring."""
    single = [((1 << width) - 1) << first for first, width in segments(parts)]
    return np.array([[sum(single[(s + k) % parts] for k in range(n + 1)) for n in range(parts)] for s in range(parts)], np.uint64)


def ring_links(frame: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Links among rows (segment, value, low, high, block, print), as one row per linked fingerprint."""
    frame = frame.sort_values(["segment", "value", "low", "high"])
    group = frame.groupby(["segment", "value", "low", "high"], sort=False).ngroup().to_numpy()
    segment, block = frame["segment"].to_numpy(), frame["block"].to_numpy()
    across = (frame["low"] != frame["high"]).to_numpy()
    prints, masks = frame["print"].to_numpy().view(np.uint64), chain_masks(parts)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    first, step, held = np.arange(len(frame)), 1, 0
    while len(first := first[first + step < len(frame)]):
        first = first[group[first] == group[first + step]]
        second = first + step
        near = ~across[first] | (block[first] != block[second])
        a, b = first[near], second[near]
        for length in range(1, parts):
            differ = np.bitwise_count((prints[a] ^ prints[b]) & masks[segment[a], length])
            a, b = a[differ <= length], b[differ <= length]
        if len(a):
            found.append((prints[a].view(np.int64), prints[b].view(np.int64)))
            held += len(a)
        if held > 1_000_000:
            found, held = [forest(*map(np.concatenate, zip(*found, strict=True)))], 0
        step += 1
    if not found:
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    members, roots = forest(*map(np.concatenate, zip(*found, strict=True)))
    return pd.DataFrame({"a": members, "b": roots})[members != roots]


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every row: id, ``fingerprint`` (signed long), ``component_id``.

    Texts are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the row's
    own id included. Equal fingerprints count once in the search, so exact
    copies cost nothing there. Null and empty texts have fingerprint 0 and are
    linked like others. Rows without an id get a group but name none; it is
    null where no row of the group has an id. Repeated rows stay.
    """
    prints = stage(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("print")), "fingerprints")
    texts = stage(prints.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    parts = max_bits + 1
    cut = [
        F.struct(F.lit(k).alias("segment"), F.shiftrightunsigned("print", first).bitwiseAND((1 << width) - 1).alias("value"))
        for k, (first, width) in enumerate(segments(parts))
    ]
    keyed = texts.select("print", F.inline(F.array(*cut)))
    tasks = max(1, texts.count() * parts // TASK_ROWS)
    place = F.pmod(F.xxhash64("segment", "value", "low", "high"), F.lit(tasks))
    links = (
        in_blocks(keyed, ["segment", "value"], "print", BLOCK_ROWS)
        .groupBy(place.alias("place"))
        .applyInPandas(lambda frame: ring_links(frame, parts), "a long, b long")
    )
    groups = components(links)
    first_ids = (
        texts.join(groups, texts["print"] == groups["node"], "left")
        .select("print", "first_id", F.coalesce("component", "print").alias("group"))
    )
    least = first_ids.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = first_ids.join(least, "group").select("print", "component_id")
    return prints.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
