"""Credentials in texts: known forms, and random strings found by token efficiency.

Subword vocabularies are learned from ordinary writing, so words and names take
few tokens while random strings take one for every character or two. A long
run of key characters with few characters per token is reported as ``random``
unless it is a plain number, a digest of a common length or a UUID. Where words
are joined to a random string, as in paths and settings, only the stretch of
parts that takes many tokens is reported.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from retention.llm.spans import masked, spans_column

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
#: A random string has at least so many characters, and at most so many per token.
LEAST_CHARACTERS = 20
MOST_PER_TOKEN = 1.8

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CHARACTERS},}}")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_PART = re.compile(rf"(?<![A-Za-z0-9]){_UUID.pattern}(?![A-Za-z0-9])|[A-Za-z0-9]+")
_HEX_ONLY = re.compile(r"[0-9a-f]+|[0-9A-F]+")
#: Hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_form(run: str) -> bool:
    """Numbers, digests and UUIDs look random but name things."""
    return run.isdigit() or bool(_UUID.fullmatch(run)) or (len(run) in DIGEST_LENGTHS and bool(_HEX_ONLY.fullmatch(run)))


def random_stretches(run: str, tokens_in: Callable[[str], int]) -> Iterator[tuple[int, int]]:
    """Stretches of the parts between separators that have too many tokens for their length.

    A part counts for a stretch by the tokens it has beyond what its length
    allows, and against it by those it lacks. Numbers never count for one, and
    known forms end it.
    """
    start = end = 0
    total = best = 0.0
    for m in _PART.finditer(run):
        known = len(m[0]) >= LEAST_CHARACTERS and known_form(m[0])
        excess = 0.0 if known else MOST_PER_TOKEN * tokens_in(m[0]) - len(m[0])
        total += min(excess, 0.0) if m[0].isdigit() else excess
        if known or total <= 0:
            if end - start >= LEAST_CHARACTERS:
                yield start, end
            start = end = m.end()
            total = best = 0.0
        elif total > best:
            start, end, best = start if best else m.start(), m.end(), total
    if end - start >= LEAST_CHARACTERS:
        yield start, end


def secrets_in(text: str, rank_file: str) -> Iterator[tuple[str, int, int, float]]:
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                yield "assign", *m.span(), 1.0
    for m in _ACCESS.finditer(text):
        yield "access", *m.span(), 1.0
    for m in _HEX.finditer(text):
        yield "hex", *m.span(), 1.0
    for m in _RUN.finditer(text):
        if not known_form(m[0]):
            tokens_in = lambda part: len(_encoding(rank_file).encode_ordinary(part))
            whole = len(m[0]) <= MOST_PER_TOKEN * tokens_in(m[0])
            for start, end in [(0, len(m[0]))] if whole else random_stretches(m[0], tokens_in):
                yield "random", m.start() + start, m.start() + end, tokens_in(m[0][start:end]) / (end - start)


def find_secrets(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets`` (replaced if there is one): all spans found in the whole text.

    The score of a random string is its number of tokens per character. Null
    and empty texts have no spans; all rows stay, repeated ones too.
    ``rank_file`` is a tiktoken vocabulary that all machines can read.
    """
    return docs.withColumn("secrets", spans_column(lambda text: secrets_in(text, rank_file), KINDS)(text_col))


def mask_secrets(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``[kind]``; other texts stay as they are."""
    return docs.withColumn(text_col, masked(lambda text: secrets_in(text, rank_file), KINDS)(text_col))
