"""Finding benchmark passages in training text with a positional inverted index.

Every run of ten words of a benchmark item is a phrase.  A phrase can only
occur where its rarest word does, so the index stores just the postings of
those words: document, position and the words around.  A phrase is found by
taking its rarest word's postings, shifting each by the word's offset in the
phrase, and comparing the words there.

Passages with some words replaced are found by proximity: most of the phrase's
words stand close together, in any order.  Any of its words may be the replaced
one, so as many of the rarest are looked up as may be missing, and one more.
All steps are joins, aggregates and array functions.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strata.sources.sinks import ensure_checkpoint_dir
from strata.sources.tables import read_table

PHRASE_WORDS = 10
NEAR_SHARE = 0.8  # of a phrase's different words, to stand close together
# Words are runs of digits, ASCII letters and all characters beyond ASCII.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The most words that are broadcast at a time (some 50 MB); more are looked up in several rounds.
WORDS_PER_ROUND = 1_000_000
PHRASES_PER_ROUND = 100_000  # the same for words that bring their phrases along


def words_of(text: Column) -> Column:
    """The words of a text in their own spelling; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def folded(word: Column) -> Column:
    """The word with A-Z in lower case; other letters keep their case."""
    return F.when(F.lower(word) == word, word).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def phrases_of(items: DataFrame, id_col: str, text_col: str, length: int = PHRASE_WORDS) -> DataFrame:
    """All phrases of the items as (item, phrase_id, phrase).

    An item of fewer than ``length`` words is one phrase, one without words
    none.  An item without an id goes by the empty name."""
    words = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                         F.transform(words_of(F.col(text_col)), folded).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), F.lit(length)).alias("phrase"))
            .select("item", F.xxhash64("phrase").alias("phrase_id"), "phrase").distinct())


def _by_rounds(words: DataFrame, look_up: Callable[[DataFrame], DataFrame], size: int = WORDS_PER_ROUND) -> DataFrame:
    """``look_up`` of the words, broadcast in rounds of bounded size."""
    rounds = words.count() // size + 1
    parts = [F.broadcast(words.where(F.pmod(F.hash("word"), F.lit(rounds)) == n)) for n in range(rounds)]
    return functools.reduce(DataFrame.unionByName, map(look_up, parts))


def anchored(phrases: DataFrame, texts: DataFrame, share: float = NEAR_SHARE) -> DataFrame:
    """The rarest words of each phrase that occur, with their rank (0 for the rarest) and offset.

    Any place with at least ``share`` of the phrase's different words has one of
    them; a share of 1 gives the rarest alone.  Words that the texts lack take a
    rank but aren't returned, so a phrase that can't occur whole has no rank 0.
    ``texts`` has the training texts as word arrays in ``words``."""
    spread = phrases.select("phrase_id", "phrase").distinct().select(
        "phrase_id", "phrase", F.posexplode("phrase").alias("offset", "word")).where(
        F.array_position("phrase", F.col("word")) == F.col("offset") + 1)
    tokens = texts.select(F.explode("words").alias("spelled")).select(folded(F.col("spelled")).alias("word"))
    counts = _by_rounds(spread.select("word").distinct(),
                        lambda words: tokens.join(words, "word").groupBy("word").agg(F.count(F.lit(1)).alias("uses")))
    by_uses = F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "word")))
    may_lack = F.floor((1 - share) * F.size("by_uses") + 1e-9).cast("int")
    return (spread.join(counts, "word", "left").groupBy("phrase_id", "phrase").agg(by_uses.alias("by_uses"))
            .select("phrase_id", "phrase", F.posexplode(F.slice("by_uses", F.lit(1), may_lack + 1)).alias("rank", "rare"))
            .where(F.col("rare.uses") > 0)
            .select("phrase_id", "phrase", "rank", "rare.offset", "rare.word"))


def build_index(texts: DataFrame, words: DataFrame, reach: int = PHRASE_WORDS - 1) -> DataFrame:
    """Postings of the given words: (key columns, word, position, first, around).

    ``around`` holds the words from ``first`` to ``reach`` behind the posting;
    positions count from 1.  If the empty word is among those given, each document
    has one posting of it, whose position is the document's word count."""
    keys = [c for c in texts.columns if c != "words"]
    tokens = (texts.withColumn("words", F.concat(F.array(F.lit("")), "words"))
              .select(*keys, "words", F.posexplode("words").alias("position", "spelled"))
              .withColumn("word", folded(F.col("spelled"))))
    first = F.greatest(F.col("position") - reach, F.lit(1))
    # Joined and split again, as that folds all the words in one go and keeps this
    # step in generated code, where the array of all words isn't copied for each posting.
    near = F.split(folded(F.array_join(F.slice("words", first + 1, F.col("position") + reach - first + 1), " ")), " ")
    own = F.col("word") == ""
    return _by_rounds(words.select("word").distinct(), lambda some: tokens.join(some, "word").select(
        *keys, "word", F.when(own, F.size("words") - 1).otherwise(F.col("position")).alias("position"),
        first.alias("first"), F.when(~own, near).alias("around")))


def matches(index: DataFrame, anchors: DataFrame, share: float = 1.0) -> DataFrame:
    """Where phrases occur, whole or in part: the index's keys, phrase_id, position, share, exact, start and end.

    At least ``share`` of a phrase's different words stand close to one of its
    rarest words, in any order; ``exact`` if the phrase stands there word by
    word, from start to end (exclusive).  ``anchors`` are those for the same share
    or a lower one.  Postings of the empty word come back with a null phrase_id."""
    keys = [c for c in index.columns if c not in ("word", "position", "first", "around")]
    start = F.col("position") - F.col("offset")
    here = F.when((F.col("rank") == 0) & (start >= F.col("first")), F.slice(
        "around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("phrase")))
    exact = F.coalesce(here == F.col("phrase"), F.lit(False))
    found = F.size(F.array_intersect("around", "phrase")) / F.size(F.array_distinct("phrase"))
    joined = index.join(anchors, "word")
    if share < 1:
        close = joined.withColumn("share", found).where(F.col("phrase").isNull() | (F.col("share") >= share))
    else:
        close = joined.where(F.col("phrase").isNull() | exact).withColumn("share", F.lit(1.0))
    return close.select(*keys, "phrase_id", "position", "share", exact.alias("exact"), start.alias("start"),
                        (start + F.size("phrase")).alias("end"))


def repeated_passages(df: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str, item_text: str,
                      length: int = PHRASE_WORDS, near_share: float | None = None) -> DataFrame:
    """How far each document repeats passages of the items.

    Returns ``id_col``, n_words, n_hit (words inside any phrase that occurs),
    item_ids (sorted names of the items whose phrases occur), contaminated and
    longest (words of the longest phrase that occurs; short items are short phrases).
    With ``near_share`` also near_item_ids (sorted names of the items of which a
    phrase has that share of its different words close together, whole ones
    included) and near_share (the largest share found, else null).
    Null and empty texts have no words; repeated rows are each reported; with
    no items, or none with words, nothing is contaminated."""
    ensure_checkpoint_dir(df.sparkSession)
    texts = df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                      words_of(F.col(text_col)).alias("words"))
    phrases = phrases_of(items, item_id, item_text, length).checkpoint()
    anchors = anchored(phrases, texts, near_share or 1.0)
    # An anchor of the empty word brings each document's word count along in the same pass.
    count = df.sparkSession.createDataFrame([("",)], "word string")
    anchors = anchors.unionByName(count, allowMissingColumns=True).checkpoint()
    found = _by_rounds(anchors, lambda some: matches(build_index(texts, some, length - 1), some, near_share or 1.0),
                       PHRASES_PER_ROUND).checkpoint()
    lengths = found.where("phrase_id IS NULL").select("id", "text_hash", "position").alias("d")
    exact = found.where("exact").select("id", "text_hash", "phrase_id", "start", "end").distinct()
    document = ["id", "text_hash"]
    before = Window.partitionBy(*document).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (exact.groupBy(*document, "start").agg(F.max("end").alias("end")).withColumn("new", new)
            .groupBy(*document).agg(F.sum(F.greatest("new", F.lit(0))).alias("n_hit"),
                                    F.max(F.col("end") - F.col("start")).alias("longest")))
    named = (exact.select(*document, "phrase_id").distinct().join(phrases.select("phrase_id", "item"), "phrase_id")
             .groupBy(*document).agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    # Null ids must meet too, so ids are compared with <=>.
    repeats = hits.alias("h").join(named.alias("n"), (F.col("h.text_hash") == F.col("n.text_hash"))
                                 & F.col("h.id").eqNullSafe(F.col("n.id"))).select("h.*", "n.item_ids").alias("f")
    whole = lengths.join(repeats, (F.col("d.text_hash") == F.col("f.text_hash"))
                         & F.col("d.id").eqNullSafe(F.col("f.id")), "left")
    none = F.array().cast("array<string>")
    columns = [F.col("d.id").alias(id_col), F.col("position").cast("long").alias("n_words"),
               F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
               F.coalesce("item_ids", none).alias("item_ids"),
               F.col("n_hit").isNotNull().alias("contaminated"),
               F.coalesce("longest", F.lit(0)).alias("longest")]
    if near_share is not None:
        near = (found.where("phrase_id IS NOT NULL").groupBy(*document, "phrase_id").agg(F.max("share").alias("share"))
                .join(phrases.select("phrase_id", "item"), "phrase_id").groupBy(*document)
                .agg(F.array_sort(F.collect_set("item")).alias("near_item_ids"), F.max("share").alias("near_share"))).alias("m")
        whole = whole.join(near, (F.col("d.text_hash") == F.col("m.text_hash"))
                           & F.col("d.id").eqNullSafe(F.col("m.id")), "left")
        columns += [F.coalesce("near_item_ids", none).alias("near_item_ids"), F.col("near_share")]
    return whole.select(*columns)


def contamination(df: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str, item_text: str,
                  length: int = PHRASE_WORDS) -> DataFrame:
    """The repeated passages of each document, contaminated by a phrase of any length."""
    return repeated_passages(df, id_col, text_col, items, item_id, item_text, length).drop("longest")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten or more words of a benchmark item, how many of their
    words do, and which items' passages they repeat with some words replaced or moved."""
    found = repeated_passages(read_table(spark, folder, "documents"), "doc_id", "text",
                              read_table(spark, folder, "benchmark"), "item_id", "text", near_share=NEAR_SHARE)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        "near_item_ids", "near_share")
