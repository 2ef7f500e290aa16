"""Which tokens of two tokenizers cover the same bytes, in every text and over the whole corpus.

The first tokenizer is a byte-level BPE of the `tokenizers` library and reads a
space and the text; the second is a `sentencepiece` model, which adds that space
itself. Where each token ends is taken from the character offsets that both
libraries report. Those can't cut within a character, so tokens that hold only
some of a character's bytes are placed by the bytes that they decode to.

Neither tokenizer has tokens that go on after the gap between a word and a
single space, so both cut there. A text is therefore aligned word by word, and
each distinct word only once per Python worker.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.words import portions
from retention.sources.scratch import stage

#: Words that one Python worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 600_000
#: Characters of new words that are encoded as one text.
ENCODED_TOGETHER = 2_000
#: Bytes of text after which a block of documents is closed.
BLOCK_BYTES = 16_000_000
_GAP = re.compile(r"(?<=\S) (?=\S)")
_DOC = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _words(text: bytes) -> list[str]:
    """Parts of a text between single spaces; none if it is empty or not UTF-8."""
    try:
        return _GAP.split(text.decode()) if text else []
    except UnicodeDecodeError:
        return []


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places starts[0], starts[0] + 1, ... for each start and length, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class WordAligner:
    """Aligned tokens of words, each of which follows a space."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        alphabet, names = byte_level_alphabet(), self.a.get_vocab()
        self._bytes_a = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            self._bytes_a[number] = bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = np.zeros((0, 3), np.int64)
        self.links = np.zeros(0, np.int64)
        self.link_starts = np.zeros(0, np.int64)

    def look_up(self, words: list[str]) -> np.ndarray:
        """Codes of words: places in ``groups`` (None where the bytes of tokens differ from the word's) and ``counts``."""
        codes, known = self.codes, len(self.codes)
        found = np.fromiter([codes.setdefault(word, len(codes)) for word in words], np.int64, len(words))
        if len(codes) > known:
            latest = list(islice(reversed(codes), len(codes) - known))[::-1]
            counts, links, held, size = [self.counts], [self.links], [], 0
            for word in latest:
                alone = word != word.strip()  # the start or end of a text; its white space must not meet other words
                if held and (alone or size >= ENCODED_TOGETHER):
                    self._align(held, counts, links)
                    held, size = [], 0
                if alone:
                    self._align([word], counts, links)
                else:
                    held.append(word)
                    size += len(word)
            if held:
                self._align(held, counts, links)
            self.counts, self.links = np.concatenate(counts), np.concatenate(links)
            lengths = self.counts.sum(1) - 2 * self.counts[:, 2]
            self.link_starts = np.cumsum(lengths) - lengths
        return found

    def _align(self, words: list[str], counts: list[np.ndarray], links: list[np.ndarray]) -> None:
        text = " " + " ".join(words)
        data = text.encode()
        a = self.a.encode(text, add_special_tokens=False)
        b = self.b.encode(text[1:], return_type="offset_mapping")
        if b"".join(map(self._bytes_a.__getitem__, a.ids)) != data or b"".join(map(self._bytes_b.__getitem__, b["ids"])) != data:
            if len(words) > 1:
                for word in words:
                    self._align([word], counts, links)
            else:
                self.groups.append(None)
                counts.append(np.zeros((1, 3), np.int64))
            return
        borders = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        ends_a = _byte_ends(a.ids, np.array(a.offsets), self._bytes_a, borders)
        ends_b = _byte_ends(b["ids"], np.array(b["offsets"]) + 1, self._bytes_b, borders)
        ends = np.union1d(ends_a, ends_b)  # a pair of overlapping tokens shares exactly one stretch between two ends
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        ids_a, ids_b = np.array(a.ids, np.int64), np.array(b["ids"], np.int64)
        links.append(ids_a[in_a] << 32 | ids_b[in_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        to_a, to_b = np.searchsorted(ends_a, cuts) + 1, np.searchsorted(ends_b, cuts) + 1
        words_end = np.cumsum([len(word.encode()) + 1 for word in words])
        to_word = np.searchsorted(cuts, words_end) + 1
        counts.append(np.diff(np.stack([to_a[to_word - 1], to_b[to_word - 1], to_word], 1), axis=0, prepend=0))
        names_a, names_b = list(map(str, a.ids)), list(map(str, b["ids"]))
        groups, i, j = [], 0, 0
        for k, m in zip(to_a.tolist(), to_b.tolist(), strict=True):
            groups.append(f"{','.join(names_a[i:k])}|{','.join(names_b[j:m])}")
            i, j = k, m
        first = 0
        for last in to_word.tolist():
            self.groups.append(";".join(groups[first:last]))
            first = last


def _byte_ends(ids: list[int], offsets: np.ndarray, decoded: list[bytes], borders: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    A token's last character ends it, unless the next token starts within that
    character or the token covers none whole: then its decoded bytes decide.
    """
    by_bytes = np.cumsum([len(decoded[k]) for k in ids])
    starts, ends = offsets[:, 0], offsets[:, 1]
    shared = np.append(starts[1:] < ends[:-1], False) | (ends <= starts)
    return np.where(shared, by_bytes, borders[ends])


_aligners: dict[tuple[str, str], WordAligner] = {}


def _blocks(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks: what can be said of each alone, its words, and the links of these words."""
    if files not in _aligners:
        _aligners.clear()
        _aligners[files] = WordAligner(*files)
    aligner, number = _aligners[files], TaskContext.get().partitionId() << 32
    ids, docs, words, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        codes, places, counts = np.unique(np.concatenate(words) if words else np.zeros(0, np.int64), return_inverse=True, return_counts=True)
        lengths = aligner.counts[codes].sum(1) - 2 * aligner.counts[codes, 2]
        pairs, links = np.unique(aligner.links[_gather(aligner.link_starts[codes], lengths)], return_inverse=True)
        totals = np.bincount(links, np.repeat(counts, lengths), len(pairs)).astype(np.int64)
        names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_words"]
        types = [pa.int64()] * 4 + [pa.string(), pa.int64()]
        columns = [pa.concat_arrays(ids), *(pa.array(column, kind) for column, kind in zip(zip(*docs, strict=True), types, strict=True))]
        rows = pa.StructArray.from_arrays(columns, ["id", *names])
        binary = [places.astype("<i4").tobytes(), lengths.astype("<i4").tobytes(), links.astype("<i4").tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays([0, len(rows)], rows), *(pa.array([b], pa.binary()) for b in binary), pa.array([pairs]), pa.array([totals])],
            ["block", "docs", "words", "word_links", "links", "pairs", "counts"],
        )

    for batch in batches:
        done = 0
        for texts in portions(batch["text"].to_pylist()):
            split = [_words(text) for text in texts]
            found = aligner.look_up(list(chain.from_iterable(split)))
            for own in np.split(found, np.cumsum([len(s) for s in split])[:-1]):
                groups = list(map(aligner.groups.__getitem__, own.tolist()))
                if None in groups or not groups:
                    docs.append((0, 0, 0, 0, "", 0))
                    continue
                n_a, n_b, n_groups = aligner.counts[own].sum(0).tolist()
                docs.append((n_a, n_b, n_groups, n_a + n_b - n_groups, hashlib.sha256(";".join(groups).encode()).hexdigest(), len(own)))
                words.append(own)
            ids.append(batch["id"].slice(done, len(texts)))
            done += len(texts)
            size += sum(map(len, texts))
            if size >= BLOCK_BYTES:
                yield block()
                ids, docs, words, size, number = [], [], [], 0, number + 1
                if len(aligner.codes) > REMEMBERED_WORDS:
                    aligner.forget()
    if docs:
        yield block()


def _with_counts(block: pa.Table, pairs: pa.Table, names: list[str]) -> pa.Table:
    """The documents of a block with what the corpus says of their links."""
    docs = block["docs"].combine_chunks().flatten()
    words, word_links, links = (np.frombuffer(block[c][0].as_py(), "<i4") for c in ("words", "word_links", "links"))
    place, total, best = (pairs[c].to_numpy() for c in ("place", "total", "best"))
    sums = np.zeros((2, len(place)), np.int64)
    sums[:, place] = best, total
    ends = np.cumsum(word_links)
    by_word = np.diff(np.pad(np.cumsum(sums[:, links], 1), ((0, 0), (1, 0)))[:, np.append(0, ends)], axis=1)
    n_words = np.cumsum(docs.field("n_words").to_numpy())
    by_doc = np.diff(np.pad(np.cumsum(by_word[:, words], 1), ((0, 0), (1, 0)))[:, np.append(0, n_words)], axis=1)
    return pa.Table.from_arrays([*docs.flatten()[:-1], *map(pa.array, by_doc)], names)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the tokens of both tokenizers, the groups they form, and how usual their links are.

    ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups`` the number of
    stretches between places where tokens of both end, and ``n_links`` the
    number of pairs of overlapping tokens. A pair of ids counts once for each of
    its links in the corpus: ``count_sum`` adds these counts up over the
    document's links, and ``n_best`` counts the links whose pair is the most
    frequent one of its second id, ties included. ``groups_sha256`` is the digest
    of the groups, each written as ``a1,a2|b1`` and joined by ``;``.

    Special tokens' strings are ordinary text. Documents that are null, empty or
    not UTF-8, or that either tokenizer alters, have no tokens: zeros and an empty
    digest. Every row counts, repeated ones too, and ids may be null.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    struct = ",".join(f"{name}:{kind}" for name, kind in (column.split() for column in _DOC.split(", ")))
    schema = f"block long, docs array<struct<id:{id_type},{struct},n_words:long>>, words binary, word_links binary, links binary, pairs array<long>, counts array<long>"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = stage(texts.mapInArrow(lambda batches: _blocks(batches, (byte_tokenizer, piece_model)), schema), "aligned", rows_together=1)
    linked = blocks.select(F.col("block").alias("home"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")).select("home", "place", "pair.*")
    totals = linked.groupBy("pairs").agg(F.sum("counts").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF)))
    known = linked.join(totals.withColumn("best", (F.col("total") == most).cast("long")), "pairs").select("home", "place", "total", "best")
    names = [id_col, *(column.split()[0] for column in _DOC.split(", ")), "n_best", "count_sum"]
    return (
        blocks.select("block", "docs", "words", "word_links", "links")
        .groupBy("block")
        .cogroup(known.groupBy("home"))
        .applyInArrow(lambda block, pairs: _with_counts(block, pairs, names), f"`{id_col}` {id_type}, {_DOC}, n_best long, count_sum long")
    )
