"""Token alignment and whitening against plain versions, over small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retention.llm import alignment, whitening


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts):
    """All counts and groups from the decoded bytes of whole texts, pair by pair."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    alphabet = alignment.byte_level_alphabet()

    def stretches(parts):
        ends = np.cumsum([len(part) for part in parts]).tolist()
        return list(zip([0, *ends[:-1]], ends, strict=True))

    docs, pairs = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(k)) for k in a]
        names = [second.id_to_piece(k) for k in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if second.is_byte(k) else n.replace("▁", " ").encode() for k, n in zip(b, names, strict=True)]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            docs.append(((0, 0, 0), "", []))
            continue
        at_a, at_b = stretches(bytes_a), stretches(bytes_b)
        links = [(a[i], b[j]) for i, (s, e) in enumerate(at_a) for j, (t, f) in enumerate(at_b) if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [
            ",".join(str(k) for k, (s, e) in zip(a, at_a, strict=True) if low <= s and e <= high) + "|" + ",".join(str(k) for k, (s, e) in zip(b, at_b, strict=True) if low <= s and e <= high)
            for low, high in zip([0, *cuts[:-1]], cuts, strict=True)
        ]
        docs.append(((len(a), len(b), len(groups)), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
        pairs.update(links)
    most = Counter()
    for (_, k), count in pairs.items():
        most[k] = max(most[k], count)
    for sizes, digest, links in docs:
        yield (*sizes, len(links), digest, sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links))


def test_alignment_matches_whole_texts(spark, monkeypatch):
    rng = random.Random(6)
    parts = ["the", "unbelievably", " ", "  ", "\n", "\r\n", "\t", "é", "中文", "ｆｕ", "🙂", "é", "<|endoftext|>", "<0x41>", "</s>", "x2024.", "'s", "\xa0", "\x00", "▁", "İ"]
    texts = [None, "", " ", "a", " a b ", "\n\n", "x" * 3000, "ü" * 500, "one ▁ two", *["".join(rng.choices(parts, [9] * 3 + [1] * 16 + [0.2] * 2, k=rng.randint(1, 40))) for _ in range(150)]]
    texts += [" ".join(rng.choices(["the", "river's", "Größe", "🙂🙂", "runs;"], k=200)), texts[3], texts[12]]
    rows = spark.createDataFrame([(k if k else None, t) for k, t in enumerate(texts)], "doc_id long, text string").withColumn("pairs", F.lit("clash")).repartition(3)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 100)
    got = alignment.align_tokens(rows, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).collect()
    by_id = {r[0] or 0: tuple(r)[1:] for r in got}
    assert len(got) == len(texts)
    for k, expected in enumerate(plain_alignment(texts)):
        assert by_id[k] == expected, texts[k]


def test_alignment_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align_tokens(rows, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("values", [[9, 4, 4, 4, 1, 0, 0], [5, 5, 5, 5, 5], [1, 1 - 1e-7, 1 - 2e-7, 0.5], [3], [1e-9, 1e-10, 1e-11, 1e-12, 1e-13], np.linspace(1, 2, 70)])
def test_sliced_spectrum(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    for matrix in (turn * values @ turn.T, np.diag(values)):
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.leading_components(matrix, 4)
        expected = np.sort(values[values > 0])[::-1][:4]
        assert np.allclose(found, expected, rtol=1e-11, atol=1e-14 * values.max())
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
        assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * values.max())
        for shift in np.linspace(-0.1, 1.1, 23) * values.max():
            assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum() or np.abs(values - shift).min() < 1e-12


def plain_whitening(vectors):
    x = np.floor(np.array(vectors, np.float64) * 256)
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    totals = [int(s) for s in fit.sum(0)]
    deviation = [sum((n * int(c) - s) ** 2 for c, s in zip(row, totals, strict=True)) for row in x]
    return n, deviation, ((x - fit.mean(0)) @ directions / np.sqrt(np.maximum(values, 1e-300)))[:, ::-1], (values / values.sum())[::-1]


def test_whitening_matches_a_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(500, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 5).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200
    short = rng.normal(size=(40, 3)).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0], [float("nan")] * 6, [float("-inf")] * 6, [1.0]]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors + short + odd)], "vec_id int, embedding array<float>").withColumn("x", F.lit("clash")).repartition(3)
    got = whitening.whiten(rows).collect()
    assert len(got) == 4 * len(vectors) + 3 * len(short)
    for own, first, count in ((vectors, 0, 4), (short, len(vectors), 3)):
        n, deviation, whitened, explained = plain_whitening(own)
        found = {(r["vec_id"] - first, r["component"]): r for r in got if 0 <= r["vec_id"] - first < len(own)}
        for c in range(count):
            column = np.array([found[k, c + 1]["whitened"] for k in range(len(own))])
            assert np.allclose(column, whitened[:, c], atol=1e-9) or np.allclose(column, -whitened[:, c], atol=1e-9)
            assert abs(found[0, c + 1]["explained"] / explained[c] - 1) < 1e-9
        assert all(r["n"] == n and r["deviation"] == deviation[k] and r["identity_error"] < 1e-9 for (k, _), r in found.items())


def test_whitening_of_extreme_and_single_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)).count() == 0
    large = [[1e300, 0.0], [-1e15, 1.0], [3.0, -0.0]]
    got = whitening.whiten(spark.createDataFrame(list(enumerate(large)), schema)).collect()
    assert {r["vec_id"] for r in got} == {0, 1, 2} and all(np.isfinite(r["whitened"]) for r in got)
