"""Repeated passages against a plain search of all strings, over small tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.llm import repeats

LAST = 2**63 - 1


def plain_repeats(rows, length=50):
    """For each row the text's bytes and the stretches to cut, by comparing all strings."""
    first: dict[bytes, int] = {}
    texts = [((LAST if i is None else i), (t or "").encode()) for i, t in rows]
    for order, text in texts:
        for k in range(len(text) - length + 1):
            string = text[k : k + length]
            first[string] = min(order, first.get(string, LAST))
    for order, text in texts:
        cut = np.zeros(len(text) + 2, int)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < order:
                cut[k + 1 : k + length + 1] = 1
        edges = np.flatnonzero(np.diff(cut))
        yield text, list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def texts_with_repeats(rng):
    words = ["stone", "river", "été", "zwölf", "a", "of", "the", "42", "🙂", "night"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "x" * rng.randint(0, 4)]) for _ in range(n))
    shared = [prose(n) for n in (8, 9, 10, 12, 40, 200)]
    rows: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, "x" * 49), (903, "x" * 50), (904, "x" * 51), (905, "x" * 400), (906, "\0" * 120), (907, "\0" * 60 + "y"), (908, "ab" * 90), (909, "b" + "ab" * 40)]
    for k in rng.sample(range(800), 120):
        rows.append((k, "".join(rng.choice([prose(rng.randint(0, 15)), rng.choice(shared), rng.choice(shared)[rng.randint(0, 20) :]]) for _ in range(rng.randint(1, 6)))))
    rows += [rows[20], (rows[21][0], rows[22][1]), (None, rows[23][1]), (None, rows[23][1] + "!"), (None, shared[5] + prose(30)), (-5, shared[4]), (950, rows[24][1]), (951, rows[24][1]), (None, None)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_all_strings(spark, seed):
    rows = texts_with_repeats(random.Random(seed))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("document", F.lit("clash")).withColumn("found", F.lit(1)).repartition(4)
    found = repeats.find_repeats(table).withColumn("kept", repeats.without("utf8", "repeats")).collect()
    got = sorted((str(r["doc_id"]), bytes(r["utf8"]), [tuple(s) for s in r["repeats"]], bytes(r["kept"])) for r in found)
    expected = []
    for (doc, _), (text, cuts) in zip(rows, plain_repeats(rows), strict=True):
        kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in cuts)], [*(s for s, _ in cuts), len(text)], strict=True))
        expected.append((str(doc), text, cuts, kept))
    assert got == sorted(expected)
    assert {r["document"] for r in found} == {"clash"}


def test_repeats_across_pieces_of_sorted_suffixes():
    rng = random.Random(3)
    rows = [(i, t) for i, t in texts_with_repeats(rng) if i is not None]
    texts, order = [(t or "").encode() for _, t in rows], np.array([i for i, _ in rows])
    [(suffixes, settled)] = repeats._suffixes(texts, order, order, np.arange(len(rows)), 50)
    place = suffixes[:, 88:].copy().view(repeats._PLACE).ravel()
    ranked = np.array(sorted(np.flatnonzero(~settled), key=lambda k: suffixes[k].tobytes()))
    nearest, farthest = repeats.induced_repeats(suffixes[ranked], place[ranked], 50)
    hit = np.concatenate([np.stack([ranked, nearest, farthest], 1)[farthest >= 0], np.stack([np.flatnonzero(settled), place["nearest"][settled], place["farthest"][settled]], 1)])
    covered = [np.zeros(len(t), bool) for t in texts]
    for k, near, far in hit.tolist():
        covered[place["check"][k]][place["anchor"][k] - far : place["anchor"][k] - near + 50] = True
    assert [c.sum() for c in covered] == [sum(b - a for a, b in cuts) for _, cuts in plain_repeats(rows)]


def test_repeats_of_tables_without_long_texts(spark):
    assert repeats.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert repeats.find_repeats(spark.createDataFrame([(1, "short"), (2, None)], "doc_id long, text string")).where("size(repeats) = 0").count() == 2
