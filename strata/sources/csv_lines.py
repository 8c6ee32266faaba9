"""Parsing landed CSV files held one physical line per row.

Each file's first line is its header.  Every line is split at the commas
outside double quotes; data lines are matched to
their file's header names, so files of one feed may order or name their
columns differently.  Fields are addressed by (trimmed) header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# One field and the comma behind it; commas inside double quotes belong to the field.
FIELD = r"""((?:"(?:[^"]++|"")*+"|[^,"]++|")*+),"""


def split_fields(line: Column) -> Column:
    """All fields of a line, however many: outer quotes removed, doubled quotes
    single, an empty field null unless it is quoted."""
    def value(raw: Column) -> Column:
        quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) > 1)
        inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).when(raw != "", raw)

    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD), F.lit(1)), value)


def csv_records(lines: DataFrame, file_glob: str) -> DataFrame:
    """Data lines of the files matching ``file_glob`` (SQL LIKE pattern) as
    (file_name, line_no, names, values): names are the file's trimmed header
    names (null for a blank one, which keeps its place), values the line's
    fields aligned with them."""
    selected = lines.where(F.col("file_name").like(file_glob))
    headers = selected.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), lambda name: F.trim(name)).alias("names"))
    data = selected.where(F.col("line_no") > 1).select("file_name", "line_no", split_fields(F.col("line")).alias("values"))
    return data.join(headers, "file_name")


def field(name: str | list[str] | tuple[str, ...]) -> Column:
    """The value of the first of ``name`` (alternative header names) that the
    line's header has; null when none does."""
    names = [name] if isinstance(name, str) else list(name)
    picks = [F.get(F.col("values"), F.array_position(F.col("names"), n) - 1) for n in names]
    return picks[0] if len(picks) == 1 else F.coalesce(*picks)
