"""Turn raw documents into packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, data_dir), works on
all documents that the step before it kept, and returns the columns of
`documents`; the last returns token pieces with their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import decontaminate, packing, secrets, simhash, toxicity
from retention.llm.jobs import SEQUENCE_TOKENS, held_out, table, tokenizer_file
from retention.sources.scratch import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"), ~held_out())
    return docs.where(toxicity.toxicity(model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Different texts with the same id, or without one, are documents of their
    own. Documents without an id stay only where their group has no other
    member with one.
    """
    keyed = docs.withColumn("key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2("text", 256).alias("digest")))
    kept = simhash.near_copies(keyed, "key").where("key = component_id").select("key").distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts; texts of nothing else go."""
    clean = decontaminate.remove_passages(docs, table(spark, data_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by their kind."""
    return secrets.mask_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", cut_benchmark),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each stage's result is stored before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
