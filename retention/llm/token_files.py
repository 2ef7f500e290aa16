"""Token ids in compact binary files, in order of document id.

A file is a row of shards. A shard holds the ids of some documents one after
the other, cut into blocks of BLOCK ids. Each block stores its smallest id and
the distances from it, packed at the width that fits nine tenths of them; the
high bits of the rest stand in an exception list. Layout, all little-endian:

    "PFOR"  uint32 bytes that follow  uint32 documents  uint32 blocks  uint64 ids
    int64 document id  and uint32 number of ids, of each document
    uint32 smallest id, uint8 width, uint16 exceptions, uint32 start, of each block
    per block: packed distances, uint16 places and uint32 high bits of exceptions

and one line feed after each shard. Spark's text writer puts the bytes down as
they are, so its commit protocol keeps files whole when tasks are repeated.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention.llm.tokens import chunk_encoder
from retention.llm.words import portions
from retention.sources.scratch import scratch_path, stage

BLOCK = 4096
PACKED_SHARE = 0.9
#: Ids after which a task closes a shard.
SHARD_IDS = 2_000_000
#: Shards in one file at most, which keeps files far below the 2 GB that Spark can read at once.
FILE_SHARDS = 100
#: Stands for a missing document id in the files.
NO_ID = 2**63 - 1
_HEAD = struct.Struct("<4sIIIQ")
_DOC = np.dtype([("id", "<i8"), ("ids", "<u4")])
_INDEX = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("start", "<u4")])


def _pack(values: np.ndarray, width: int) -> bytes:
    unit = 2 if width <= 16 else 4
    if width == 8 * unit:
        return values.astype(f"<u{unit}").tobytes()
    bits = np.unpackbits(values.astype(f"<u{unit}").view(np.uint8).reshape(-1, unit), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def _unpack(data: bytes, count: int, width: int) -> np.ndarray:
    unit = 2 if width <= 16 else 4
    if width == 8 * unit:
        return np.frombuffer(data, f"<u{unit}", count).astype(np.uint32)
    bits = np.zeros((count, 8 * unit), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    return np.packbits(bits, axis=1, bitorder="little").view(f"<u{unit}").ravel().astype(np.uint32)


def write_shard(documents: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one shard, without the line feed."""
    index = np.zeros(-(-len(ids) // BLOCK), _INDEX)
    body, start = [], 0
    for k in range(len(index)):
        block = ids[k * BLOCK : (k + 1) * BLOCK]
        least = block.min()
        distance = block - least
        width = int(np.partition(distance, int(PACKED_SHARE * (len(block) - 1)))[int(PACKED_SHARE * (len(block) - 1))]).bit_length()
        far = np.flatnonzero(distance >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
        packed = _pack(distance & np.uint32((1 << width) - 1), width) if width else b""
        body += [packed, far.astype("<u2").tobytes(), (distance[far] >> np.uint32(width)).astype("<u4").tobytes()]
        index[k] = least, width, len(far), start
        start += len(packed) + 6 * len(far)
    docs = np.zeros(len(documents), _DOC)
    docs["id"], docs["ids"] = documents, lengths
    rest = b"".join([docs.tobytes(), index.tobytes(), *body])
    return _HEAD.pack(b"PFOR", len(rest), len(docs), len(index), len(ids)) + rest


def read_shards(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, numbers of ids, all ids in a row) of each shard of a file."""
    at = 0
    while at < len(content):
        magic, size, n_docs, n_blocks, n_ids = _HEAD.unpack_from(content, at)
        if magic != b"PFOR":
            raise ValueError(f"no shard at byte {at}")
        at += _HEAD.size
        docs = np.frombuffer(content, _DOC, n_docs, at)
        index = np.frombuffer(content, _INDEX, n_blocks, at + docs.nbytes)
        body = at + docs.nbytes + index.nbytes
        ids = np.empty(n_ids, np.uint32)
        for k, (least, width, exceptions, start) in enumerate(index.tolist()):
            count = min(BLOCK, n_ids - k * BLOCK)
            far = body + start + -(-count * width // 8)
            distance = _unpack(content[body + start : far], count, width) if width else np.zeros(count, np.uint32)
            places = np.frombuffer(content, "<u2", exceptions, far)
            distance[places] |= np.frombuffer(content, "<u4", exceptions, far + 2 * exceptions) << np.uint32(width)
            ids[k * BLOCK : k * BLOCK + count] = distance + np.uint32(least)
        yield docs["id"], docs["ids"].astype(np.int64), ids
        at += size + 1


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, markers_as_text: bool) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def shard() -> pa.RecordBatch:
        data = write_shard(*(np.concatenate(part) for part in zip(*held, strict=True)))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

    for batch in batches:
        documents, done = batch["id"].to_numpy(zero_copy_only=False), 0
        for texts in portions(batch["text"].to_pylist()):
            ids, lengths = chunk_encoder(tokenizer_file, markers_as_text).encode(texts)
            ends = np.cumsum(lengths)
            held.append((documents[done : done + len(texts)], lengths + 1, np.insert(ids, ends, end_id)))
            done += len(texts)
            if sum(len(h[2]) for h in held) >= SHARD_IDS:
                yield shard()
    if held:
        yield shard()


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", markers_as_text: bool = True
) -> None:
    """Write the ids of every whole text, then ``end_id``, in ascending id order to files under ``path``.

    Null texts are empty. Rows without an id come last, under the id NO_ID; rows
    with equal ids stand in the order of their texts. The strings of special tokens
    in texts are ordinary text, or get their ids if not ``markers_as_text``.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).cast("binary").alias("text"))
    (
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(lambda batches: _encoded(batches, tokenizer_file, end_id, markers_as_text), "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", FILE_SHARDS)
        .text(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents under ``path``: ``doc_id``, ``file``, ``place`` in the file, ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                place = 0
                for documents, lengths, ids in read_shards(content.as_py()):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    values = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                    )
                    columns = [pa.array(documents, mask=documents == NO_ID), pa.array([file] * len(ends)), pa.array(np.arange(place, place + len(ends))), pa.array(lengths), values.cast(pa.binary())]
                    place += len(ends)
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "place", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(decoded, "doc_id long, file string, place long, n_tokens long, ids binary")


def token_positions(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", markers_as_text: bool = True
) -> DataFrame:
    """Write ``docs`` to token files and read back where each document lies.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (checksum of its ids).
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_file, end_id, id_col, text_col, markers_as_text)
    found = stage(read_token_files(spark, path).select("doc_id", "file", "place", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-index")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first_id"))
    in_order = Window.orderBy(F.col("first_id").asc_nulls_last(), F.length("file"), "file")  # files of one range may start with the same id
    before = files.select("file", (F.sum("total").over(in_order) - F.col("total")).alias("before"))
    within = Window.partitionBy("file").orderBy("place")
    return found.join(before, "file").select(
        F.col("doc_id").alias(id_col), (F.col("before") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )
