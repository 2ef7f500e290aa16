"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

The text speaks through the likelihood of its letter triples under a model of
each language. The language declared in the markup, the address suffix and the
host speak through how often they go with each language over all pages. Hosts
with few pages lean on their address suffix, and suffixes on the whole table.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.sources.scratch import stage

#: Texts per language that the letter model is fitted on, chosen by a hash of their ids.
SAMPLE_TEXTS = 300
TRIPLES = 1 << 16
#: Letter triples are not independent: all of a text count as so many at most.
EVIDENCE = 60.0
#: Pages whose weight the prior of a host and a suffix has.
PRIOR_PAGES = 5.0
_SILENT = re.compile(r"<(!--|(?:script|style|nav|template)\b)", re.I)
_CLOSING = {"!--": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "nav", "template")}
_TAG = re.compile(r"<[^>]*>")


def page_text(markup: str | None) -> str:
    """What a page shows: its markup without tags, comments and silent elements; marks that never close are text."""
    markup = markup or ""
    parts, done, at, unclosed = [], 0, 0, set()
    while mark := _SILENT.search(markup, at):
        name, at = mark[1].lower(), mark.end()
        end = None if name in unclosed else _CLOSING[name].search(markup, at)
        if end is None:
            unclosed.add(name)
            continue
        parts.append(markup[done : mark.start()])
        done = at = end.end()
    shown = " ".join([*parts, markup[done:]])
    tags = shown.rfind(">") + 1
    return html.unescape(_TAG.sub(" ", shown[:tags]) + shown[tags:])


def _triples(text: str) -> np.ndarray:
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    codes = np.frombuffer((" " + " ".join(letters.split()) + " ").encode("utf-32-le"), np.uint32).astype(np.int64)
    return ((codes[:-2] * 961 + codes[1:-1]) * 31 + codes[2:]) * 40503 % TRIPLES


def letter_model(docs: DataFrame, text_col: str = "text", language_col: str = "lang", id_col: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """(languages, log probability of each letter triple in each) from a sample of labelled texts."""
    labelled = docs.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    languages = sorted(r[0] for r in labelled.select(language_col).distinct().collect())
    counts = np.full((TRIPLES, len(languages)), 0.1)
    for k, language in enumerate(languages):
        own = labelled.where(F.col(language_col) == language)
        ids = [r[0] for r in own.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_TEXTS).collect()]
        for (text,) in own.where(F.col(id_col).isin(ids)).select(text_col).toLocalIterator():
            counts[:, k] += np.bincount(_triples(text), minlength=TRIPLES)
    return languages, np.log(counts / counts.sum(0)).astype(np.float32)


def _likelihoods(model: np.ndarray):
    @F.arrow_udf("array<double>")
    def column(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages:
            triples = _triples(page_text(page.as_py()))
            weight = min(1.0, EVIDENCE / max(len(triples), 1))
            rows.append((model[triples].sum(0, dtype=np.float64) * weight).tolist())
        return pa.array(rows, pa.list_(pa.float64()))

    return column


def _posterior(logs: Column) -> Column:
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _sums(column: str, count: int) -> Column:
    return F.array(*[F.sum(F.col(column)[k]) for k in range(count)])


def identify_languages(pages: DataFrame, languages: list[str], model: np.ndarray, id_col: str = "page_id", url_col: str = "url", markup_col: str = "html") -> DataFrame:
    """Language of every page: id, ``language``, ``probability`` and the ``declared`` language.

    Pages without text, address or declaration are judged by what is left, at
    the least by how common each language is. Ties go to the language first in
    ``languages``. All rows stay, repeated ones too. Without any language, as
    when no labelled text is known, language and probability are null.
    """
    size = len(languages)
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    markup = F.coalesce(markup_col, F.lit(""))
    first_tag = F.substring_index(F.substring(markup, F.nullif(F.instr(F.lower(markup), F.lit("<html")), F.lit(0)), F.length(markup)), ">", 1)
    declared = F.lower(F.regexp_extract(F.coalesce(first_tag, F.lit("")), r"(?i)\blang\s*=\s*[\"']?([a-z]+)", 1))
    if not languages:
        return pages.select(id_col, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.nullif(declared, F.lit("")).alias("declared"))
    read = stage(
        pages.select(F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared"), _likelihoods(model)(markup_col).alias("text"))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("named", F.when(F.col("declared").isin(languages), F.col("declared")).otherwise("")),
        "page-languages",
    ).withColumn("share", _posterior(F.col("text")))
    total = read.agg(_sums("share", size).alias("s")).first()["s"]
    total = [(x or 0.0) + 1.0 for x in total]
    overall = F.array(*[F.lit(x / sum(total)) for x in total])
    by_name = read.groupBy("named").agg(_sums("share", size).alias("name_sum"))
    by_suffix = read.groupBy("suffix").agg(_sums("share", size).alias("suffix_sum"), F.count("*").alias("suffix_pages"))
    by_host = read.groupBy("suffix", "host").agg(_sums("share", size).alias("host_sum"), F.count("*").alias("host_pages"))
    smooth = lambda sums, pages_, prior: F.zip_with(sums, prior, lambda s, p: (F.greatest(s, F.lit(0.0)) + PRIOR_PAGES * p) / (pages_ + PRIOR_PAGES))
    hosts = by_host.join(by_suffix, "suffix").withColumn("suffix_prior", smooth(F.col("suffix_sum"), F.col("suffix_pages"), overall)).drop("suffix", "suffix_sum", "suffix_pages")
    others = F.zip_with("host_sum", "share", lambda s, own: s - own)
    prior = smooth(others, F.col("host_pages") - 1, F.col("suffix_prior"))
    name_given = F.transform(F.arrays_zip("name_sum", F.array(*[F.lit(x) for x in total]).alias("t")), lambda z: F.log((z["name_sum"] + 0.5) / (z["t"] + 1.0)))
    fused = read.join(F.broadcast(by_name), "named").join(hosts, "host").withColumn(
        "logs", F.zip_with(F.zip_with("text", prior, lambda t, p: t + F.log(p)), name_given, lambda a, b: a + b)
    ).withColumn("chance", _posterior(F.col("logs")))
    best = F.array_max("chance")
    return fused.select(
        F.col("id").alias(id_col), F.element_at(F.array(*map(F.lit, languages)), F.array_position("chance", best).cast("int")).alias("language"), best.alias("probability"), F.nullif("declared", F.lit("")).alias("declared")
    )
