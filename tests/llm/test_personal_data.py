import re
import time

from strata.llm.personal_data import anchor_finder, find_spans, luhn, personal_data
from tests.llm.texts import documents, odd_texts

# All personal data below is made up for the tests.
EXAMPLES = [
    "mail ann.b+c@mail.example.com, or bob@localhost; x@y@z.example.org.",
    "@@a@b.c a@b..c.d a@b.c@d.e Übel@mail.de x" + "y" * 500 + "@a-b.co.uk",
    "at 18.33.209.180 not 300.1.1.1 but 1.2.3.4.5.6.7.8 and 010.000.0.00001 1.2.3 4.5.6",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 41111111111111111111111111, 4111  1111 1111 1111 5500005555555559",
    "+1 (934) 555-5057 +49 30 1234567.89 +1 +12 ++44 20 7946 0958 + 44 20 (020)",
    "1.2.3.4 4111 1111 1111 1111 1.2.3.4-5", "+1 4111 1111 1111 111 2 +999 999 999 999 999 999",
    "0" * 5000 + ".1.1.1", "",
]
BASE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def plain_search(text):
    """The four basic kinds by searching the whole text with one pattern each."""
    found = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "phone": lambda: 10 <= len(digits) <= 15,
                "ip": lambda: all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and luhn(digits)}[kind]():
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_basic_kinds_equal_a_plain_search():
    anchors = anchor_finder()
    for text in [*EXAMPLES, " ".join(EXAMPLES), "".join(EXAMPLES), *(t or "" for _, t in odd_texts())]:
        assert [s for s in find_spans(text, anchors) if s[0] in BASE] == plain_search(text)


def test_long_texts_take_one_pass():
    anchors = anchor_finder()
    started = time.process_time()
    for text in ("7" * 300_000, "7." * 150_000, "+" + "1(" * 150_000, "a@" * 100_000, "x" * 300_000 + "@"):
        find_spans(text, anchors)
    assert time.process_time() - started < 20


def test_cues_and_logins():
    text = 'IBAN: DE44500105175407324931 token = "1beb58b8af68" account number: none password=ab12 https://me:pw@host.example/x'
    found = [(kind, text[start:end]) for kind, start, end in find_spans(text, anchor_finder())]
    assert ("account", "DE44500105175407324931") in found and ("account", "1beb58b8af68") in found
    assert ("login", "https://me:pw@host.example") in found
    assert len([kind for kind, _ in found if kind == "account"]) == 2


def test_every_row_is_reported(spark):
    rows = [(1, "a@b.example"), (1, "a@b.example"), (None, None), (2, "")]
    found = personal_data(documents(spark, rows), "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in found) == [
        (0, []), (1, [("email", 0, 11)]), (1, [("email", 0, 11)]), (2, [])]
    assert personal_data(documents(spark, []), "doc_id", "text").collect() == []
