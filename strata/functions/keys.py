"""Hash keys: record hashes, surrogate keys and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SEPARATOR = "|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_hash(*cols) -> Column:
    """Lower-hex MD5 of the columns as text joined by '|', a null part hashed as ''.

    Used to detect content changes between record versions."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def surrogate_key(*cols) -> Column:
    """Lower-hex MD5 of the parts joined by '|'; null when any part is null."""
    pieces = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(SEPARATOR))
        pieces.append(_col(c).cast("string"))
    return F.md5(F.concat(*pieces))


def date_key(c) -> Column:
    """yyyyMMdd integer key of a date or timestamp column."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
