"""Finding personal data by anchors that local parsers expand.

One Aho-Corasick pass per text finds the anchors: at-signs, digits, plus
signs, address schemes and identifier cues such as "IBAN" or "password".  A
small parser per kind then looks at the characters around the anchor, finds
the boundaries and validates them.  Text without anchors costs one pass only.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.batches import map_columns
from strata.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "login", "account")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_RUN = re.compile(r"[0-9][0-9.\x20-]*")
# Addresses start where digits start, and no digits are given back, so long runs of them take one pass.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
# Words that announce an identifier, and the identifier itself: separators,
# an optional quote, then at least six letters or digits with a digit among them.
CUES = ("iban", "account", "acct", "passport", "ssn", "password", "token", "api_key", "secret")
ACCOUNT = re.compile(r"(?:\x20?(?:no|number|nr)\b\.?)?\x20?[:=#]\x20?[\"']?((?=[A-Za-z]*[0-9])[A-Za-z0-9]{6,})")


def anchor_finder() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("number", 1))
    for mark, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        automaton.add_word(mark, (kind, len(mark)))
    for cue in CUES:
        for spelling in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(spelling, ("account", len(spelling)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _numbers(text: str, start: int, end: int):
    """IP addresses and card numbers in one run of digits, dots, spaces and hyphens."""
    for m in IP.finditer(text, start, end):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text, start, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All personal data in ``text`` as (kind, start, end), by start, then kind.

    Positions count code points, the end is exclusive.  Matches of one kind
    never overlap; the leftmost wins."""
    found: list[tuple[str, int, int]] = []
    email_end = number_end = login_end = account_end = 0
    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor == "number":
            if at >= number_end:
                number_end = NUMBER_RUN.match(text, at).end()
                found.extend(_numbers(text, at, number_end))
        elif anchor == "email":
            start = at
            while start > email_end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                email_end = m.end()
                found.append(("email", start, email_end))
        elif anchor == "phone":
            if (m := PHONE.match(text, at)) and 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", at, m.end()))
        elif anchor == "login":
            start = at
            while start > login_end and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := LOGIN.match(text, at)):
                login_end = m.end()
                found.append(("login", start, login_end))
        elif at >= account_end and not text[at - 1 : at].isalnum() and (m := ACCOUNT.match(text, last + 1)):
            account_end = m.end()
            found.append(("account", m.start(1), account_end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def personal_data(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The personal data of every whole text.

    Returns ``id_col`` and spans, an array of (kind, start, end) that is empty
    for null, empty and clean texts.  Repeated rows are each reported."""
    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, " \
             "spans array<struct<kind: string, start: long, end: long>>"

    def start():
        anchors = anchor_finder()

        def work(ids, texts):
            return ids, [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(text or "", anchors)]
                         for text in texts]
        return work

    return map_columns(df.select(id_col, text_col), schema, start)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate personal data in every document.

    spans lists every finding as kind:start:end; base_sha256 digests those of
    the four basic kinds (email, ip, card, phone) in the same form."""
    found = personal_data(read_table(spark, folder, "documents"), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = list(map(count, KINDS))
    return found.select("doc_id", *counts[:4], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), *counts[4:])
