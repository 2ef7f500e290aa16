"""Web archives (WARC) with revisit records, and their globally ordered index.

Pages with the same payload are stored once: one of them is a `response`
record, the others are `revisit` records that point to it. Reading the archives
back gives an index run per file, sorted by URL key and capture time. Tasks
merge the runs range by range with a loser tree, which yields the capture
history of every URL in order over all files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.sources.scratch import scratch_path, stage

#: Records in one archive file at most.
FILE_RECORDS = 5_000
#: Stands for a missing page id in record names.
NO_ID = "unknown"
#: Stands for a missing capture time.
NO_TIME = "1970-01-01T00:00:00Z"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]+")
INDEX = "url_key string, captured string, url string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, position long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, captured: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record without the last line end; a revisit leaves the payload out."""
    http = _HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{NO_ID if page_id is None else page_id}>",
        "WARC-Date": captured,
        "WARC-Target-URI": _UNSAFE.sub("", url or "") or "urn:none",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n"


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        at = end + 4 + int(fields["Content-Length"])
        yield fields, content[end + 4 : at]
        at += 4


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the last to the first, then path and query."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def write_archives(pages: DataFrame, path: str, captured: Column, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_shared_bytes: int = 0) -> None:
    """Write one WARC record for each row of ``pages`` to gzip files under ``path``.

    ``captured`` is the capture time as text. Of equal payloads of at least
    ``least_shared_bytes`` the row with the largest id is the response and the
    others revisit it; repeats of that very row are responses too. Null
    payloads are empty. Rows without an id revisit too, and are responses only if
    all rows with their payload lack one.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(captured, F.lit(NO_TIME)).alias("captured"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")
    )
    digests = rows.withColumn("digest", F.sha1("payload"))
    shared = digests.where(F.octet_length("payload") >= least_shared_bytes).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("captures")).where("captures > 1")
    firsts = digests.join(shared, "digest", "left").withColumn("refers_to", F.when(F.coalesce(F.col("id") < F.col("last"), F.lit(True)), F.col("last")))

    @F.arrow_udf("binary")
    def records(ids: pa.Array, urls: pa.Array, times: pa.Array, payloads: pa.Array, refers: pa.Array) -> pa.Array:
        return pa.array([record(*row) for row in zip(*(c.to_pylist() for c in (ids, urls, times, payloads, refers)), strict=True)], pa.binary())

    value = records("id", "url", "captured", "payload", "refers_to").cast("string").alias("value")
    firsts.select(value).write.option("lineSep", "\r\n").option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def _index_run(file: str, content: bytes) -> pd.DataFrame:
    rows = []
    for fields, block in read_records(content):
        http = block[: block.index(b"\r\n\r\n")].decode()
        refers = fields.get("WARC-Refers-To")
        url = fields["WARC-Target-URI"]
        name = fields["WARC-Record-ID"][10:-1]
        page = None if name == NO_ID else int(name)
        size = int(http.rsplit("Content-Length: ", 1)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if refers is None and payload_digest(block[len(http) + 4 :]) != digest:
            raise ValueError(f"damaged payload of page {page} in {file}")
        rows.append((url_key(url), fields["WARC-Date"], url, page, size, digest, fields["WARC-Type"], int(refers[10:-1]) if refers else None, file))
    rows.sort(key=lambda r: (r[0], r[1], r[3] is not None, r[3]))
    run = pd.DataFrame([(*r, k) for k, r in enumerate(rows)], columns=[c.split()[0] for c in INDEX.split(", ")])
    return run.astype({"page_id": "Int64", "refers_to": "Int64"})


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    runs = [run for run in runs if run]
    size = len(runs)
    at = [0] * size
    heads: list[tuple | None] = [run[0] for run in runs]

    def before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] <= heads[b])

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while size and heads[winner] is not None:
        yield heads[winner]
        at[winner] += 1
        heads[winner] = runs[winner][at[winner]] if at[winner] < len(runs[winner]) else None
        node = (winner + size) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = [f for f in frames if len(f)]
    if not held:
        return
    rows = pd.concat(held, ignore_index=True).sort_values(["file", "position"], ignore_index=True)
    keys = list(zip(rows["url_key"], rows["captured"], rows["page_id"].notna(), rows["page_id"].fillna(0), rows.index, strict=True))
    runs = [[keys[k] for k in places] for places in rows.groupby("file", sort=False).indices.values()]
    yield rows.iloc[[key[4] for key in merge_runs(runs)]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Capture histories of all archives under ``path``, ordered by URL key, capture time and page id."""

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, content in zip(frame["path"], frame["content"], strict=True):
                yield _index_run(file, gzip.decompress(content))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    index = stage(files.mapInPandas(runs, INDEX), "archive-index")
    return index.repartitionByRange("url_key", "captured", "page_id").mapInPandas(_merged, INDEX)


def archive_pages(pages: DataFrame, captured: Column, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write ``pages`` to archives in scratch storage and return the index read back from them."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path, captured, id_col, url_col, payload_col)
    return read_archives(pages.sparkSession, path)
