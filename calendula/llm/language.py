"""Language of web pages by Bayesian fusion of four kinds of evidence.

Character trigrams of the visible text give likelihoods.  Grouped sums of what they suggest, over
all pages, then tell how often pages of each language declare a language in their markup or carry a
suffix in their address, and how languages are spread over hosts.  Host priors are smoothed by
those of the host's domain, and these by the whole collection.  A page's own share is taken out of
its host's and domain's counts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calendula.llm.storage import stored

BUCKETS = 1 << 15
PER_LANGUAGE = 400
SALTS = 16
TRUST = 0.1
SMOOTHING = 4.0
_HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def trigrams(text: str) -> np.ndarray:
    """Counts of hashed character trigrams, case and digits ignored."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where((codes < 65) | (codes == 0xA0), 32, codes)
    return np.bincount((codes[:-2] * 31337 + codes[1:-1] * 1009 + codes[2:] * 31) % BUCKETS, minlength=BUCKETS)


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities from labelled documents.

    Uses at most ``per_language`` documents of each language, those of lowest hash.  A language
    whose documents hold no trigram is left out.  The driver gets at most ``BUCKETS`` sums a language.
    """
    ids = docs.where("lang is not null and doc_id is not null").select("lang", "doc_id", F.pmod("doc_id", F.lit(SALTS)).alias("salt"))
    # First within salted parts of a language, so the last step sees a fixed number of rows of each.
    for keys in (["lang", "salt"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        ids = ids.withColumn("place", place).where(F.col("place") <= per_language)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                sums[lang] = sums.get(lang, 0) + trigrams(text or "")
        for lang, seen in sums.items():
            used = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": seen[used]})

    # At most per_language ids for each language, so the broadcast has a fixed bound.
    chosen = docs.select("doc_id", "text", "lang").join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"])
    found = chosen.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    names = sorted(set(found["lang"]))
    sums = np.full((len(names), BUCKETS), 0.5)
    sums[np.searchsorted(names, found["lang"]) if names else [], found["bucket"]] += found["n"]
    return names, np.log(sums / sums.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(pages: DataFrame, names: list[str], table: np.ndarray, trust: float = TRUST) -> DataFrame:
    """page_id, host, domain, suffix, declared language and log likelihoods of each page.

    Trigrams overlap, so their log likelihood counts only to the part ``trust``.
    """
    held = pages.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("array<double>")
    def likelihoods(markup: pd.Series) -> pd.Series:
        def one(page: str | None) -> np.ndarray:
            seen = trigrams(html.unescape(_HIDDEN.sub(" ", page or "")))
            used = np.flatnonzero(seen)
            score = held.value[:, used].astype(float) @ seen[used] * trust
            return score - score.max(initial=-np.inf)
        return pd.Series([one(p) for p in markup])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    path = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://[^/?#]+/([A-Za-z]{2})(?:[/?#-]|$)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", 1))
    rows = pages.select("page_id", host.alias("host"), declared.alias("declared"), path.alias("path"), likelihoods("html").alias("text_log"))
    return rows.select("page_id", "host", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
                       F.when(F.col("path") != "", F.col("path")).otherwise(F.regexp_extract("host", r"([^.]+)$", 1)).alias("suffix"), "declared", "text_log")


def identify(pages: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """page_id, language, confidence and the evidence used, one row per page.

    Missing text, markup or address just add no evidence; a page without any gets the collection's
    most frequent language with its share as confidence.  Without languages both are null.
    """
    if not names:
        return pages.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"))
    size = len(names)
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
    rows = stored(text_evidence(pages, names, table), "page-language")
    rows = rows.withColumn("odds", F.transform("text_log", lambda x: F.exp(x))).withColumn("total", total("odds"))
    rows = rows.withColumn("share", F.transform("odds", lambda x: x / F.col("total"))).drop("odds", "total")
    sums = F.array(*[F.sum(F.col("share")[i]) for i in range(size)])

    whole = [x or 0 for x in rows.agg(sums.alias("sums")).first().sums]
    overall = F.array(*[F.lit((x + 1) / (sum(whole) + size)) for x in whole])

    # What the other pages with the same value suggest: one sum a language, and their total.
    pages = rows
    for key in ("declared", "suffix", "domain", "host"):
        rows = rows.join(pages.groupBy(key).agg(sums.alias("sums")), key)
        rows = rows.withColumn(f"{key}_sums", F.zip_with("sums", "share", lambda n, own: F.greatest(F.lit(0.0), n - own))).drop("sums")
        rows = rows.withColumn(f"{key}_total", total(f"{key}_sums"))

    def smoothed(key: str, prior: Column) -> Column:
        return F.zip_with(f"{key}_sums", prior, lambda n, p: (n + SMOOTHING * p) / (F.col(f"{key}_total") + SMOOTHING))

    rows = rows.withColumn("domain_prior", smoothed("domain", overall))
    rows = rows.withColumn("fused", F.zip_with("text_log", smoothed("host", F.col("domain_prior")), lambda a, p: a + F.log(p)))
    for key in ("declared", "suffix"):
        # How much likelier the page's value is in each language than overall.
        given = F.zip_with(smoothed(key, overall), overall, lambda n, p: F.log(n / p))
        rows = rows.withColumn("fused", F.when(F.col(key) == "", F.col("fused")).otherwise(F.zip_with("fused", given, lambda a, x: a + x)))
    rows = rows.withColumn("best", F.array_max("fused"))
    weight = F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    at = F.array_position("fused", F.col("best")).cast("int")
    return rows.select("page_id", F.element_at(F.array(*map(F.lit, names)), at).alias("language"), (1 / weight).alias("confidence"), "declared", "suffix", "host")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, learned from the documents' language labels."""
    model = train(spark.read.parquet(f"{folder}/documents.parquet"))
    return identify(spark.read.parquet(f"{folder}/pages.parquet"), *model)
