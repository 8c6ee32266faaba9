import time

from pyspark.sql import functions as F

from strata.llm.language_id import HIDDEN, MARKUP, identify, learn
from tests.llm.texts import LONG_ID, documents, odd_texts


def test_held_out_documents_and_pages(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    half = F.pmod(F.xxhash64("text"), F.lit(2))  # copies stay on one side
    model = learn(table.where(half == 0), "text", "lang")
    held_out = table.where(half == 1)
    found = identify(held_out, "doc_id", "text", model, "source").join(held_out, "doc_id")
    assert found.where("language = lang").count() >= 0.97 * held_out.count()
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    named = identify(pages, "page_id", "html", model, "url", markup=True).join(pages, "page_id")
    assert named.where(F.col("language") == F.regexp_extract("html", 'lang="(..)"', 1)).count() >= 0.97 * pages.count()


def test_evidence_beyond_the_text(spark):
    model = learn(spark.createDataFrame([("the cat and the dog " * 900, "en"), ("der Hund und die Katze " * 900, "de")],
                                        "text string, lang string"), "text", "lang")
    rows = [(1, '<html lang="de"><p>OK</p>', "http://a.example/"), (2, "<p>OK</p>", "http://b.de/"),
            (3, "<p>OK</p>", "http://c.example/en/x"), (4, '<html lang="de">the dog and the cat and the dog and the cat', None),
            *((10 + n, "der Hund und die Katze", "http://d.example/") for n in range(9)), (5, "OK", "http://d.example/"),
            (6, "", "http://d.example/"), (7, None, None), (8, "\x01\x02\x7f" * 500, "http://z.example")]
    pages = spark.createDataFrame(rows, "id long, text string, url string")
    found = {r.id: r.language for r in identify(pages, "id", "text", model, "url", markup=True).collect()}
    assert [found[i] for i in range(1, 9)] == ["de", "de", "en", "en", "de", "und", "und", "und"]


def test_country_endings_are_not_language_codes(spark):
    model = learn(spark.createDataFrame([("el gat i el gos " * 900, "ca"), ("katten och hunden " * 900, "sv")],
                                        "text string, lang string"), "text", "lang")
    rows = [(1, "OK", "http://a.ca/"), (2, "OK", "http://a.sv/"), (3, "OK", "http://a.se/"), (4, "OK", "http://a.ca/sv/")]
    found = identify(spark.createDataFrame(rows, "id long, text string, url string"), "id", "text", model, "url").collect()
    plain = {r.id: r.confidence for r in found}
    assert {r.id: r.language for r in found if r.id > 2} == {3: "sv", 4: "sv"} and max(plain[1], plain[2]) < plain[3]


def test_unclosed_markup_takes_one_pass():
    started = time.process_time()
    for text in ("<" * 500_000, "<script" * 50_000, "<!--" * 50_000, "<html " * 50_000, "<script>x</script " * 20_000):
        HIDDEN.sub(" ", text)
        MARKUP.search(text)
    assert time.process_time() - started < 10
    assert HIDDEN.sub("", "a<b>c</b><script>x<y</script>d<!-- e --> f <p class='g'>h<!-- i") == "acd f h"


def test_rare_languages_are_learnt_from_large_tables(spark):
    rows = [(f"the cat and the dog {n}", "en") for n in range(3000)] + [("the dog and the cat", "en")] * 500
    rows += [("η γάτα και ο σκύλος είναι στο σπίτι", "el")]
    model = learn(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", 20)
    assert model.languages == ["el", "en", "und"]
    found = identify(documents(spark, [(1, "ο σκύλος και η γάτα"), (2, "the cat")]), "doc_id", "text", model).collect()
    assert {r.doc_id: r.language for r in found} == {1: "el", 2: "en"}


def test_odd_rows_and_empty_table(spark):
    model = learn(spark.createDataFrame([("ka lo mi", "xx")], "text string, lang string"), "text", "lang")
    found = identify(documents(spark), "doc_id", "text", model).collect()
    assert len(found) == len(odd_texts()) and LONG_ID in {r.doc_id for r in found}
    assert all(0 <= r.confidence <= 1 for r in found)
    assert identify(documents(spark, []), "doc_id", "text", model).collect() == []
