"""Archives, toxicity, page languages and the whole pipeline, over small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.llm import archives, language, toxicity


def test_archives_give_back_every_page_in_order(spark):
    rows = [(k, f"http://www.Host{k % 7}.example.org/p{k % 5}?q={k}", f"<p>{k % 40} é\r\n\r\nWARC/1.1</p>") for k in range(300)]
    rows += [(400, None, None), (401, "not a url\n", ""), (402, "http://[broken", None), (403, "http://a.example", "only once"), (403, "http://a.example", "only once"), (None, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash")).repartition(5)
    got = archives.archive_pages(pages, F.date_format(F.timestamp_seconds("page_id"), "yyyy-MM-dd'T'HH:mm:ss'Z'")).collect()
    payload = {i: (h or "").encode() for i, _, h in rows}
    last = {}
    for i, p in payload.items():
        last[p] = max(i, last.get(p, i)) if i is not None else last.get(p)
    assert sorted(str(r["page_id"]) for r in got) == sorted(str(i) for i, _, _ in rows)
    for r in got:
        own = payload[r["page_id"]]
        first = last[own] == r["page_id"]
        digest = base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(own), digest)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first else ("revisit", last[own]))
    order = [(r["url_key"], r["captured"], r["page_id"] or 0) for r in got]
    assert order == sorted(order)


def test_small_payloads_are_not_shared(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    path = archives.scratch_path(spark, "archives")
    archives.write_archives(pages, path, F.lit("2024-01-01T00:00:00Z"), least_shared_bytes=3)
    got = {r["page_id"]: r["refers_to"] for r in archives.read_archives(spark, path).collect()}
    assert got == {1: None, 2: None, 3: 4, 4: None}


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_like_sorting(count):
    rng = random.Random(count)
    runs = [sorted((rng.randint(0, 9), rng.random()) for _ in range(rng.randint(0, 20))) for _ in range(count)]
    assert list(archives.merge_runs(runs)) == sorted(x for run in runs for x in run)


def ordinary(rng: random.Random, words: int) -> list[str]:
    return [rng.choice("alpha beta gamma delta river stone cloud lamp garden table".split()) for _ in range(words)]


def test_toxic_texts_are_found_among_unlabelled_ones(spark):
    # The insults are made up for the test.
    rng = random.Random(6)
    texts, truth = [], []
    for k in range(2500):
        words = ordinary(rng, rng.choice([5, 30, 300]))
        truth.append(k % 6 == 0)
        if truth[-1]:
            words[rng.randrange(len(words))] = rng.choice(["blockhead,", "Nitwit", "dunce!"])
        texts.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate(texts), (9000, None), (9001, ""), (None, "x")], "doc_id long, text string").withColumn("chosen", F.lit("clash"))
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(truth) if k % 7 < 3] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") % 5 != 0)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(model)).collect()}
    held_out = [(scores[k] >= 0.5, t) for k, t in enumerate(truth) if k % 5 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.98
    assert scores[9000] == scores[9001] < 0.5
    assert len(scores) == len(texts) + 3


def test_toxicity_learns_from_whole_samples_of_distinct_words(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(toxicity, "fit", lambda toxic, unlabelled, prior: samples.extend([toxic, unlabelled]))
    docs = spark.range(13_000).select(F.col("id").alias("doc_id"), F.lit("Stone river stone").alias("text"))
    toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") < 5_000).cast("int").alias("toxic")), F.lit(True))
    assert [len(texts) for texts in samples] == [4_000, 12_000]
    assert {tuple(sorted(text.split())) for texts in samples for text in texts} == {(b"river", b"stone")}


def test_toxicity_without_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert docs.select(toxicity.toxicity(model)).first()[0] < 0.5


def test_page_languages_on_held_out_pages(spark):
    rng = random.Random(9)
    words = {"de": "der schöne Garten liegt hinter einem großen Haus und".split(), "en": "the pretty garden lies behind that large house with".split(), "fr": "le beau jardin est derrière cette grande maison où".split()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    docs = spark.createDataFrame([(k, text(lang, 50), lang) for k, lang in enumerate(sorted(words) * 40)] + [(None, "x", "en"), (999, None, "en"), (998, "x", None)], "doc_id long, text string, lang string")
    languages, model = language.letter_model(docs)
    assert languages == sorted(words)
    truth = {k: rng.choice(languages) for k in range(300)}
    pages = [(k, f"https://{lang}{k % 3}.example.{lang}/a", f"<html lang='{lang if k % 4 else 'en'}'><script>the the</script><p>{text(lang, 12 if k % 10 else 0)}</p>") for k, lang in truth.items()]
    pages += [(500, None, None), (501, "", ""), (501, "", ""), (502, "://", "<html lang=xx>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("share", F.lit("clash"))
    got = language.identify_languages(table, languages, model).collect()
    assert len(got) == len(pages)
    assert all(r["language"] in languages and 0 < r["probability"] <= 1 for r in got)
    assert np.mean([truth[r["page_id"]] == r["language"] for r in got if r["page_id"] in truth]) > 0.97


def test_different_texts_with_one_id_or_none_are_kept(spark):
    import corpus_pipeline

    rng = random.Random(12)
    texts = ["".join(rng.choice("abcdefgh    ") for _ in range(600)) for _ in range(12)]
    named = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (8, texts[1]), (None, texts[1])]
    unnamed = [(None, t) for t in texts[2:]] + [(None, texts[2])]
    docs = spark.createDataFrame(named + unnamed, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(7, texts[0]), (7, texts[1]), *((None, t) for t in texts[2:])], key=str)


def test_pipeline_keeps_clean_texts_and_acts_on_the_rest(spark, tmp_path):
    import corpus_pipeline

    # Insults and credentials are made up for the test.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(3, 8)))
    clean = {k: " ".join(word() for _ in range(rng.randint(30, 200))) for k in range(400)}
    rude = {1000 + k: f"{' '.join(word() for _ in range(40))} you blockhead" for k in range(100)}
    passage = " ".join(word() for _ in range(30))
    other = {2000: clean[5], 2001: clean[6] + " end", 2002: f"{clean[7][::-1]} {passage}", 2003: passage, 2004: f"{clean[8][::-1]} password=abcdefgh12"}
    rows = [(k, t, "en", "s", len(t)) for k, t in {**clean, **rude, **other}.items()] + [(5, clean[5], "en", "s", 1), (3000, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k in rude)) for k in {**clean, **rude}], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stage(step(spark, docs, str(tmp_path)), name)
        assert docs.columns == before.columns
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert docs.count() == len(left)
    assert {k: left.get(k) for k in clean} == clean
    assert not set(left) & {*rude, 2000, 2001, 2003}
    assert passage not in left[2002] and "[assign]" in left[2004] and left[3000] is None
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r[0] for r in packed.select("doc_id").collect()} == set(left)
