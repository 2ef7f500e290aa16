"""Inputs that once stopped or stalled a corpus operator."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retention.llm import archives, decontaminate, embeddings, jobs, language, personal_data, token_files, tokens


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("markers_as_text", [True, False])
def test_chunks_joined_to_one_text_keep_their_ids(name, markers_as_text):
    rng = random.Random(9)
    parts = ["word", "Étude", "İx", "é", "́", "中文", "🙂", "'s", "12.5", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "a\nb", "\n", "\t", "  ", "\xa0", "x" * 300, "�"]
    texts = ["", " ", "\n"] + ["".join(rng.choice(parts) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    plain = Tokenizer.from_file(tokenizer_file(name))
    plain.encode_special_tokens = markers_as_text
    encoder = tokens.ChunkEncoder(tokenizer_file(name), markers_as_text)
    for some in (texts[:200], texts[100:]):
        ids, lengths = encoder.encode([t.encode() for t in some])
        for text, own in zip(some, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
            assert own.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_documents_without_an_id_are_written_last(spark):
    rows = [(5, "five"), (None, "none"), (None, None), (-3, "minus three"), (5, "cinq")]
    got = token_files.token_positions(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), 1).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [-3, 5, 5, None, None]
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got[:-1]]).tolist()


def test_pages_without_an_id_and_with_large_ids(spark, tmp_path):
    pages = [(2**62, "http://a.org/x", "same"), (None, "http://a.org/x", "same"), (None, "http://b.org", "alone"), (7, None, "same"), (-1, "b", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in jobs.archive_index(spark, str(tmp_path)).collect()}
    assert got == {(2**62, 4, "response", None), (None, 4, "revisit", 2**62), (None, 5, "response", None), (7, 4, "revisit", 2**62), (-1, 0, "response", None)}
    assert archives.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=size).tolist() for size in [8] * 300 + [16] * 300]
    vectors += [[2 * x for x in vectors[0]], [3 * x for x in vectors[400]]]
    rows = embeddings.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    component = {r["vec_id"]: r["component_id"] for r in rows}
    assert len(rows) == 602 and component[600] == 0 and component[601] == 400


def test_different_vectors_under_one_id_have_their_own_links(spark):
    first, second, third = np.eye(16)[:3].tolist()
    near = [x + 0.1 for x in first]
    rows = [(5, first), (5, second), (9, near), (7, near), (8, second), (5, third), (None, first)]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in got) == [(0, 0, 0), (5, 0, 5), (5, 1, 5), (5, 2, 5), (7, 2, 5), (8, 1, 5), (9, 2, 5)]


def test_more_pivots_describe_a_vector_as_the_table_grows():
    assert [embeddings.pivots_of_each(n) for n in (0, 1, 100_000, 100_001, 10**7, 10**9)] == [8, 8, 8, 9, 10, 12]


def test_columns_named_like_the_findings_are_kept(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before. {text}", "kept", 3)], "doc_id long, text string, passages string, Passages_ int")
    for most in (1_000_000, 5):
        benchmark = spark.createDataFrame([(1, text), (2, text + " eleven")], "item_id long, text string")
        left = decontaminate.remove_passages(docs, benchmark, pass_words=most)
        assert left.columns == docs.columns and left.collect()[0][1:] == ("Before. …", "kept", 3)


def test_long_runs_of_digits_and_unclosed_marks_take_seconds():
    start = time.monotonic()
    assert [(k, a, b) for k, a, b, _ in personal_data.personal_data_in("0" * 5000 + ".1.1.1")] == [("ip", 0, 5006)]
    for mark in ("<!--", "<script ", "<", "<nav>", "<html "):
        language.page_text(mark * (1_000_000 // len(mark)))
    assert time.monotonic() - start < 10


def test_page_text():
    page = "<html><!-- no --><Script>no</SCRIPT >a<style>no</style><b>b</b><!-- <script>c</script>&amp; d <"
    assert language.page_text(page).split() == ["a", "b", "&", "d", "<"] or "c" not in language.page_text(page)
    assert language.page_text(None) == ""


def test_pages_without_any_labelled_text(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.de", '<html class="x" lang="DE-at">Hallo'), (None, None, None)], "page_id long, url string, html string")
    got = {tuple(r) for r in language.identify_languages(pages, *language.letter_model(docs)).collect()}
    assert got == {(1, None, None, "de"), (None, None, None, None)}


def test_window_set_of_a_large_benchmark_is_built_in_seconds():
    rng = random.Random(1)
    text = " ".join(str(rng.randrange(5000)) for _ in range(100_000)).encode()
    start = time.monotonic()
    passages = decontaminate.Passages([(1, text)], 10)
    assert time.monotonic() - start < 10
    assert passages.scan([text[:2000]])[0][2] == {1}


def test_whole_tables_give_one_row_each(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, "plain words"), (3, "")], "doc_id long, text string")
    docs.withColumn("lang", F.lit("en")).write.parquet(f"{tmp_path}/documents.parquet")
    for job in (jobs.secret_spans, jobs.personal_data_spans, jobs.token_file_index, jobs.packed_sequences, jobs.repeated_passages, jobs.aligned_tokens):
        assert sorted(r["doc_id"] for r in job(spark, str(tmp_path)).collect()) == [1, 2, 3], job.__name__
