"""Corpus jobs: each reads its tables from a folder and returns one result table.

Tokenizer files come from the folder that the environment variable
TOKENIZER_DIR names on every machine, unless the caller names another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import alignment, archives, decontaminate, embeddings, language, packing, personal_data, repeats, secrets, simhash, spans, token_files, toxicity, whitening

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _hash(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and keeper of every vector at a cosine of 0.9."""
    return embeddings.near_vectors(table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places by kind."""
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    counts = [spans.count_of("secrets", kind).alias(f"n_{kind}") for kind in secrets.KINDS]
    base = _hash(spans.listing("secrets", secrets.BASE_KINDS)).alias("base_sha256")
    return found.select("doc_id", *counts[:3], base, spans.listing("secrets").alias("spans"), counts[3])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [spans.count_of("personal_data", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    base = _hash(spans.listing("personal_data", personal_data.BASE_KINDS)).alias("base_sha256")
    return found.select("doc_id", *counts[:4], base, spans.listing("personal_data").alias("spans"), *counts[4:])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS, markers_as_text=False)
    stored = packing.stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    packed = packing.pack(stored, ["row", "piece"], SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, table(spark, data_dir, "benchmark"))
    hit = F.aggregate("findings.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    items = F.array_join(F.array_sort(F.transform("findings.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "findings.n_words", hit.alias("n_hit"), F.size("findings.items").cast("long").alias("n_items"), _hash(items).alias("items_sha256"), (hit > 0).alias("contaminated")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files written from the corpus."""
    return token_files.token_positions(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, markers_as_text=False)


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the capture histories read back; page numbers, within 8,000 years, stand in for capture times."""
    seconds = F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(250_000_000_000))
    captured = F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    index = archives.archive_pages(table(spark, data_dir, "pages"), captured)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, takes no part in learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, data_dir, "labels"), ~held_out())
    scored = docs.withColumn("score", toxicity.toxicity(model))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = simhash.near_copies(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, with letter models learned from the documents."""
    languages, model = language.letter_model(table(spark, data_dir, "documents"))
    return language.identify_languages(table(spark, data_dir, "pages"), languages, model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that it repeats from earlier ones."""
    found = repeats.find_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.octet_length("utf8").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.without("utf8", "repeats"), 256).alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    return alignment.align_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every vector."""
    found = whitening.whiten(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
