"""Fast exact tokenization of whole texts with the `tokenizers` library.

BPE merges never reach across the gap between a word and the space after it,
so a text's ids are those of its space-separated chunks put together. Each
chunk is encoded once per Python worker and then looked up, which is several
times faster than encoding running text and gives the same ids. New chunks are
encoded many at a time as one text, whose offsets tell their ids apart. Texts in
which spaces touch other white space are encoded whole.
"""

from __future__ import annotations

import ctypes
import gc
import os
from itertools import islice
from operator import itemgetter
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks remembered by one Python worker before it starts afresh; bounds its memory.
REMEMBERED_CHUNKS = 800_000
#: New chunks that are encoded as one text.
JOINED_CHUNKS = 200
#: Such texts whose full encodings, of which only the ids stay, are held at a time.
ENCODED_TOGETHER = 25
#: An idle worker then gives the memory back to other jobs.
IDLE_SECONDS = 8
_END = itemgetter(1)


class ChunkEncoder:
    """Token ids of UTF-8 texts under one tokenizer file.

    The strings of special tokens in texts are ordinary text if ``markers_as_text``, else they get their ids.
    """

    def __init__(self, tokenizer_file: str, markers_as_text: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = markers_as_text
        self._markers = [] if markers_as_text else [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        same = lambda one, other: self.tokenizer.encode(one).ids == self.tokenizer.encode(other).ids
        self._lowers, self._drops_space = same("A", "a"), same("a b", "a \n\t b ")
        self._normal = bytes(b + 32 if self._lowers and 65 <= b <= 90 else 32 if self._drops_space and 9 <= b <= 13 else b for b in range(256))
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[bytes | tuple[bytes], int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._open = np.zeros(0, bool)

    def _look_up(self, chunks: list) -> np.ndarray:
        """Codes of chunks: bytes stand after a space, a tuple holds the start of a text."""
        codes, known = self._codes, len(self._codes)
        places = np.fromiter([codes.setdefault(chunk, len(codes)) for chunk in chunks], np.int64, len(chunks))
        if len(codes) > known:
            latest = list(islice(reversed(codes), len(codes) - known))[::-1]
            ids, starts, lengths, runs_on = self._encode_chunks(latest)
            self._starts = np.concatenate([self._starts, len(self._ids) + starts])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids])
            self._open = np.concatenate([self._open, runs_on])
        return places

    def _encode_chunks(self, chunks: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, where each chunk's ids start, how many they are, whether the next chunk may change them)."""
        starts, lengths, runs_on = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64), np.zeros(len(chunks), bool)
        ids: list[np.ndarray] = []
        alone, joinable, done = [], [], 0
        for k, chunk in enumerate(chunks):
            if isinstance(chunk, tuple) or not chunk or not (33 <= chunk[0] < 127 and 33 <= chunk[-1] < 127):
                text = chunk[0].decode(errors="replace") if isinstance(chunk, tuple) else " " + chunk.decode(errors="replace")
                runs_on[k] = not self._drops_space and (not text or text[-1].isspace())
                if isinstance(chunk, tuple) or text[1:] != text.strip():
                    alone.append((k, text))
                    continue
            joinable.append(k)
        for first in range(0, len(joinable), JOINED_CHUNKS * ENCODED_TOGETHER):
            some = [joinable[k : k + JOINED_CHUNKS] for k in range(first, min(first + JOINED_CHUNKS * ENCODED_TOGETHER, len(joinable)), JOINED_CHUNKS)]
            texts = [(b" " + b" ".join([chunks[k] for k in members])).decode(errors="replace") for members in some]
            for members, text, encoding in zip(some, texts, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
                own = np.array(encoding.ids, np.uint32)
                ends = np.cumsum([len(chunk) + 1 for chunk in text[1:].split(" ")])
                at = np.searchsorted(ends, np.fromiter(map(_END, encoding.offsets), np.int64, len(own)))
                lengths[members] = np.bincount(at, minlength=len(members))
                starts[members] = done + np.cumsum(lengths[members]) - lengths[members]
                ids.append(own)
                done += len(own)
        for first in range(0, len(alone), JOINED_CHUNKS * ENCODED_TOGETHER):
            some = alone[first : first + JOINED_CHUNKS * ENCODED_TOGETHER]
            for (k, _), encoding in zip(some, self.tokenizer.encode_batch_fast([text for _, text in some], add_special_tokens=False), strict=True):
                ids.append(np.array(encoding.ids, np.uint32))
                starts[k], lengths[k] = done, len(ids[-1])
                done += len(ids[-1])
        return np.concatenate(ids), starts, lengths, runs_on

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row as uint32, number of ids of each text)."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self._codes) > REMEMBERED_CHUNKS:
            self._forget()
        if self._lowers or self._drops_space:  # variants then share an entry, but accents must join capitals before these change
            lowered = [text.translate(self._normal) for text in texts]
            texts = [text if any(mark in low for mark in (b"\xcc", b"\xcd", *self._markers)) else low for text, low in zip(texts, lowered, strict=True)]
        split = pc.split_pattern(pa.array(texts, pa.binary()), b" ")
        edges = split.offsets.to_numpy().astype(np.int64)
        words = pc.dictionary_encode(split.flatten())
        places = self._look_up(words.dictionary.to_pylist())[words.indices.to_numpy()]
        starts, lasts = edges[:-1], edges[1:] - 1
        places[starts] = self._look_up([(text.partition(b" ")[0],) for text in texts])
        runs_on = self._open[places]
        runs_on[lasts] = False
        whole = np.unique(np.searchsorted(starts, np.flatnonzero(runs_on), "right") - 1)
        lengths = self._lengths[places]
        if len(whole):
            places[starts[whole]] = self._look_up([(texts[k],) for k in whole.tolist()])
            lengths[starts[whole]] = self._lengths[places[starts[whole]]]
            for k in whole.tolist():
                lengths[starts[k] + 1 : lasts[k] + 1] = 0
        ends = np.cumsum(lengths)
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._starts[places] - ends + lengths, lengths)]
        return ids, np.diff(ends[lasts], prepend=0)


_encoders: dict[tuple[str, bool], ChunkEncoder] = {}
_idle: list[Timer] = []
_C = ctypes.CDLL(None)


def _let_go() -> None:
    _encoders.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    if hasattr(_C, "malloc_trim"):
        _C.malloc_trim(0)


def chunk_encoder(tokenizer_file: str, markers_as_text: bool = True) -> ChunkEncoder:
    """The worker's encoder of a tokenizer file, kept from task to task and let go after IDLE_SECONDS without a call."""
    while _idle:
        _idle.pop().cancel()
    key = (tokenizer_file, markers_as_text)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(*key)
    encoder = _encoders[key]
    timer = Timer(IDLE_SECONDS, _let_go)
    timer.daemon = True
    timer.start()
    _idle.append(timer)
    return encoder
