"""Preparing the documents table for training, stage by stage.

Each stage gets the documents that the one before it kept and returns those it
keeps itself, with the same columns; the last returns the encoded texts.
Results are written between stages, so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strata.llm import byte_bpe, language_id, line_dedup, phrase_index, shingle_join
from strata.sources.sinks import publish
from strata.sources.tables import read_table

ROW = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row: ids may be null or repeat, also with another text.

    Written tables are read in the same parts each time, so a row keeps its number."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of numbered documents whose numbers are among the kept ones."""
    return docs.join(kept.select(ROW), ROW, "left_semi").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any known language, null and empty texts among them.

    Repeated rows are judged alike; an empty table stays empty."""
    rows = _numbered(docs)
    model = language_id.learn(docs, "text", "lang")
    found = language_id.identify(rows, ROW, "text", model, "source")
    return _keep(rows, found.where(F.col("language") != language_id.UNDETERMINED)).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, but for their first occurrence,
    and documents of which nothing else is left, null and empty texts among them."""
    # The other columns travel with each text as its id, doc_id first; ids are hashed, which maps can't be.
    maps = [f.name for f in docs.schema if isinstance(f.dataType, T.MapType)]
    others = [F.map_entries(c).alias(c) if c in maps else F.col(c)
              for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    row = F.struct("doc_id", *others, F.monotonically_increasing_id().alias(ROW)).alias("row")
    kept = line_dedup.drop_repeated_lines(docs.select(row, "text"), "row", "text", keep_first=True)
    left = kept.where(F.trim("kept_text") != "").select(
        "row.*", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars"))
    return left.select(*[F.map_from_entries(c).alias(c) if c in maps else c for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the first in the table.

    Repeated rows are copies of each other; documents that merely share an id
    are not; null and empty texts are like no other and stay."""
    rows = _numbered(docs)
    groups = shingle_join.linked_documents(rows, ROW, "text")
    return _keep(rows, groups.where(F.col(ROW) == F.col("component_id"))).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words of a benchmark item, or consist
    mostly of a shorter item; short items also occur in texts that have nothing to do with them."""
    rows = _numbered(docs)
    found = phrase_index.repeated_passages(rows, ROW, "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    leaked = (F.col("longest") >= phrase_index.PHRASE_WORDS) | (2 * F.col("longest") > F.col("n_words"))
    return _keep(rows, found.where(~leaked)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the texts that are left, with digests that prove that they decode to themselves."""
    return byte_bpe.token_table(docs, "doc_id", "text")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
