"""JSON validity tests for landed text columns.

A text counts as one document when it still parses after being wrapped, once
in an array and once in an object: that accepts repeated keys and any outer
white space, and refuses malformed text, a second document and stray text
behind the first.  Spark's streaming JSON functions do the parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

JSON_BLANKS = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _opens_with(text: Column, bracket: str) -> Column:
    return F.substring(F.ltrim(text, F.lit(JSON_BLANKS)), 1, 1) == bracket


def _is_one_value(text: Column) -> Column:
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    named = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return alone & named


def is_json_document(c) -> Column:
    """True when the text parses as JSON (any value); false for null or malformed text."""
    return F.coalesce(_is_one_value(_col(c)), F.lit(False))


def is_json_object(c) -> Column:
    """True when the text is one well-formed JSON object."""
    text = _col(c)
    return F.coalesce(_opens_with(text, "{") & _is_one_value(text), F.lit(False))


def is_json_array(c) -> Column:
    """True when the text is one well-formed JSON array."""
    text = _col(c)
    return F.coalesce(_opens_with(text, "[") & _is_one_value(text), F.lit(False))
