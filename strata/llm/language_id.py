"""Language identification that weighs text, markup, address and host together.

Four kinds of evidence are added up as log-probabilities: how likely each
language makes the text (byte trigrams), the language that the markup declares,
the language that the address hints at, and how often the same host, its domain
and the whole corpus have each language.  Host shares come from grouped counts
and are smoothed by the domain's, those by the corpus's; a page's own vote is
left out.  A text that no language explains better than random bytes stays
undetermined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.batches import map_stream
from strata.sources.sinks import ensure_checkpoint_dir
from strata.sources.tables import read_table

BUCKETS = 1 << 16
SAMPLE_ROWS = 4000  # about the most different texts of each language that the trigram model learns from
TEXT_WEIGHT = 0.05  # neighbouring trigrams say much the same, so each counts less
MARKUP_TRUST, ADDRESS_TRUST = 0.9, 0.7
SMOOTHING = 20.0
UNDETERMINED = "und"
MARKUP = re.compile(r"<html[^<>]*?\blang\s*=\s*[\"']?([A-Za-z]{2})", re.IGNORECASE)
# What isn't closed runs to the end of the page; a tag ends before the next one starts.
HIDDEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*+>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*+>", re.IGNORECASE | re.DOTALL)
ADDRESS = re.compile(r"^[a-z]+://(?:[^/@]*@)?([^/:?#]*)[^/?#]*(?:/([a-z]{2})(?:[/?#-]|$))?", re.IGNORECASE)
# The language that most pages of a country's addresses are in. Countries with
# several main languages, and all other endings, say nothing about the language.
COUNTRY_LANGUAGES = {
    "ar": "es", "at": "de", "au": "en", "br": "pt", "cl": "es", "cn": "zh", "co": "es", "cz": "cs", "de": "de", "dk": "da",
    "es": "es", "fi": "fi", "fr": "fr", "gr": "el", "hu": "hu", "ie": "en", "it": "it", "jp": "ja", "kr": "ko", "mx": "es",
    "nl": "nl", "no": "no", "nz": "en", "pe": "es", "pl": "pl", "pt": "pt", "ro": "ro", "ru": "ru", "se": "sv", "sv": "es",
    "tr": "tr", "ua": "uk", "uk": "en", "us": "en",
}


def trigrams(text: str) -> np.ndarray:
    """The bucket of each byte trigram of the lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


class TextModel:
    """How likely each language makes a text; the last row stands for random bytes."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = [*sorted(counts), UNDETERMINED]
        rows = [np.log((counts[name] + 0.5) / (counts[name].sum() + 0.5 * BUCKETS)) for name in sorted(counts)]
        self.table = np.array([*rows, np.full(BUCKETS, -np.log(BUCKETS))], np.float32)

    def scores(self, text: str) -> list[float]:
        found = trigrams(text) if text.strip() else np.empty(0, np.uint32)
        return [float(row[found].sum(dtype=np.float64)) * TEXT_WEIGHT for row in self.table]


def learn(labelled: DataFrame, text_col: str, language_col: str, sample_rows: int = SAMPLE_ROWS) -> TextModel:
    """A text model from about ``sample_rows`` different texts of each language, or all if it has fewer.

    Texts are chosen by their hash: of a language with n different texts, those
    in the lowest ``sample_rows`` / n of the hash range."""
    texts = (labelled.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull())
             .select(F.col(text_col).alias("text"), F.col(language_col).alias("language"), F.xxhash64(text_col).alias("key")))
    share = F.least(sample_rows / F.approx_count_distinct("key"), F.lit(1.0))
    limits = texts.groupBy("language").agg(((2 * share - 1) * 2.0**63).alias("limit"))
    sample = (texts.join(F.broadcast(limits), "language").where(F.col("key") <= F.col("limit"))
              .dropDuplicates(["language", "key"]).select("text", "language").repartition("language"))

    def count(stream: Iterator[tuple]) -> Iterator[tuple]:
        counts: dict[str, np.ndarray] = {}
        for text, language in stream:
            counts.setdefault(language, np.zeros(BUCKETS, np.int64))
            counts[language] += np.bincount(trigrams(text), minlength=BUCKETS)
        yield from ((language, found.tobytes()) for language, found in counts.items())

    counts: dict[str, np.ndarray] = {}
    for language, found in map_stream(sample, "language string, counts binary", count, 8).collect():
        counts[language] = counts.get(language, 0) + np.frombuffer(found, np.int64)
    return TextModel(counts)


def _evidence(model: TextModel, text: str, markup: bool, address: str | None) -> tuple[list[float], str, str]:
    """Scores of text, markup and address; host and domain."""
    declared = MARKUP.search(text) if markup else None
    scores = model.scores(HIDDEN.sub(" ", text) if markup else text)
    parts = ADDRESS.match(address or "")
    host = (parts[1] if parts else address or "").lower()
    suffix = host.rpartition(".")[2]
    hint = parts[2].lower() if parts and parts[2] else COUNTRY_LANGUAGES.get(suffix)
    for language, trust in ((declared and declared[1].lower(), MARKUP_TRUST), (hint, ADDRESS_TRUST)):
        if language in model.languages[:-1]:
            others = np.log((1 - trust) / (len(model.languages) - 1))
            scores = [s + (np.log(trust) if name == language else others)
                      for s, name in zip(scores, model.languages, strict=True)]
    return scores, host, ".".join(host.split(".")[-3:])


def identify(df: DataFrame, id_col: str, text_col: str, model: TextModel, address_col: str | None = None,
             markup: bool = False) -> DataFrame:
    """The language of every whole text.

    ``address_col`` holds a URL or the plain name of a source; ``markup`` says
    that the texts are HTML.  Returns ``id_col``, text_hash (to tell rows with
    the same id apart), language, confidence (0 to 1) and host.  Null, empty and blank texts and those
    without any language are "und"; rows without an address share one host; of
    equally likely languages the first by name wins."""
    ensure_checkpoint_dir(df.sparkSession)
    id_type, count = df.schema[id_col].dataType.simpleString(), len(model.languages)
    address = F.col(address_col).cast("string") if address_col else F.lit(None).cast("string")

    def weigh(stream: Iterator[tuple]) -> Iterator[tuple]:
        for key, text_hash, text, where in stream:
            scores, host, domain = _evidence(model, text or "", markup, where)
            blank = not (text or "").strip()
            yield key, text_hash, scores, count - 1 if blank else int(np.argmax(scores)), blank, host, domain

    votes = map_stream(df.select(id_col, F.xxhash64(text_col), text_col, address.alias("_address")),
                       f"id {id_type}, text_hash long, scores array<double>, vote int, blank boolean, host string, domain string",
                       weigh).checkpoint()

    def tally(name: str) -> Column:
        return F.array(*[F.count_if(F.col("vote") == n) for n in range(count)]).alias(name)

    def summed(name: str) -> Column:
        return F.array(*[F.sum(F.col("hosts")[n]) for n in range(count)]).alias(name)

    hosts = votes.groupBy("domain", "host").agg(tally("hosts")).checkpoint()
    whole = hosts.agg(summed("n")).first()["n"] or []
    corpus = [((n or 0) + 1) / (sum(n or 0 for n in whole) + count) for n in whole] or [1 / count] * count
    priors = hosts.join(hosts.groupBy("domain").agg(summed("domains")), "domain").drop("domain").checkpoint()

    def share(votes_of: Column, n: Column, own: Column, wider: Column) -> Column:
        total = F.aggregate(votes_of, F.lit(0).cast("long"), lambda a, b: a + b)
        return (F.get(votes_of, n) - own + SMOOTHING * wider) / (total - 1 + SMOOTHING)

    def fused(score: Column, n: Column) -> Column:
        own = (F.col("vote") == n).cast("int")
        wider = share(F.col("domains"), n, own, F.get(F.array(*map(F.lit, corpus)), n))
        return score + F.log(share(F.col("hosts"), n, own, wider))

    joined = votes.join(priors, "host").withColumn("fused", F.transform("scores", fused))
    best = F.array_max("fused")
    chosen = F.when(F.col("blank"), count - 1).otherwise(F.array_position("fused", best).cast("int") - 1)
    weight = F.aggregate("fused", F.lit(0.0), lambda total, score: total + F.exp(score - best))
    return joined.select(F.col("id").alias(id_col), "text_hash",
                         F.get(F.array(*map(F.lit, model.languages)), chosen).alias("language"),
                         F.when(F.col("blank"), 0.0).otherwise(1 / weight).alias("confidence"), "host")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, learnt from the labelled documents."""
    model = learn(read_table(spark, folder, "documents"), "text", "lang")
    return identify(read_table(spark, folder, "pages"), "page_id", "html", model, "url", markup=True).drop("text_hash")
