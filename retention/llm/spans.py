"""Spans found in texts: a common column type, its summary, and redaction.

Start and end count code points from 0; the end is exclusive.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def spans_column(find, kinds: tuple[str, ...]):
    """Column function of a text: what ``find(text)`` yields as (kind, start, end, score), by start, then kind as listed."""
    rank = {kind: k for k, kind in enumerate(kinds)}

    @F.arrow_udf(SPANS)
    def column(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            spans = sorted(find(text.as_py() or ""), key=lambda s: (s[1], rank[s[0]]))
            rows.append([{"kind": k, "start": a, "end": b, "score": float(score)} for k, a, b, score in spans])
        return pa.array(rows, _ARROW)

    return column


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listing(spans: str, kinds: tuple[str, ...] | None = None) -> Column:
    """The spans (of ``kinds``) as text: kind:start:end, comma-joined in order."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, spans: list[dict], mark: str) -> str:
    """``text`` with each stretch covered by spans replaced by ``mark`` and its first kind."""
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], mark.format(span["kind"])]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def masked(find, kinds: tuple[str, ...], mark: str = "[{}]"):
    """Column function of a text: the text with what ``find(text)`` yields masked; null stays null."""
    rank = {kind: k for k, kind in enumerate(kinds)}

    def mask(text: str | None) -> str | None:
        spans = sorted(find(text), key=lambda s: (s[1], rank[s[0]])) if text else []
        return redacted(text, [{"kind": s[0], "start": s[1], "end": s[2]} for s in spans], mark) if spans else text

    @F.arrow_udf("string")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([mask(text.as_py()) for text in texts], pa.string())

    return column
