"""Fill-in-the-middle training texts: prefix, suffix and middle in a new order.

Two places of a text, drawn from its id, cut it in three.  The places are
counted in characters but lie somewhere in UTF-8, where characters take one to
four bytes.  So texts are cut into chunks at places that a rolling hash of the
last bytes picks: equal passages give equal chunks in whatever text they stand.
A chunk's summary (its characters, and whether its text or its edge holds a
marker) is computed once and found again by the chunk's content.  Running
totals of the characters lead to the chunk with a cut, and only there
characters are counted.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.batches import Remembered, map_columns
from strata.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
CHUNK_BITS = 8  # chunks of some 256 bytes
WINDOW_DOUBLINGS = 4  # the rolling hash covers 16 bytes
REMEMBERED_CHUNKS = 50_000
LONGEST_REMEMBERED = 4096


def chunks(text: bytes) -> list[bytes]:
    """A UTF-8 text cut where the hash of the 16 bytes before has its low bits clear,
    though never inside a character."""
    letters = np.frombuffer(text, "u1")
    rolling = _LETTERS[letters]
    for doubling in range(WINDOW_DOUBLINGS):
        width = 1 << doubling
        rolling[width:] += rolling[:-width] << np.uint32(width)
    # The top bits depend on the whole window.
    cuts = (rolling[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) & (letters[1:] & 0xC0 != 0x80)
    edges = [0, *(np.flatnonzero(cuts) + 1).tolist(), len(text)]
    return [text[a:b] for a, b in itertools.pairwise(edges)]


_LETTERS = np.random.default_rng(11).integers(1 << 32, size=256, dtype="u4")


def _summary(chunk: bytes) -> tuple[int, bool, bytes, bytes]:
    """Characters, whether a marker lies inside, and the edges that may hold a part of one."""
    text = chunk.decode()
    return len(text), any(marker in text for marker in MARKERS), chunk[:2], chunk[-2:]


def _rearranged(text: str | None, numbers: list[int], known: dict, plain_percent: int, suffix_first_percent: int):
    packed = (text or "").encode()
    if not packed:
        return 0, "plain", None, None, ""
    parts = chunks(packed)
    found = [known[part] if len(part) <= LONGEST_REMEMBERED else _summary(part) for part in parts]
    ends = list(itertools.accumulate(summary[0] for summary in found))
    n = ends[-1]
    edges = b"|".join([b"".join((before[3], after[2])) for before, after in itertools.pairwise(found)])
    # A marker over more than two chunks needs one of a single byte.
    short = any(len(part) < 3 for part in parts) and any(marker.encode() in packed for marker in MARKERS)
    marked = short or any(summary[1] for summary in found) or any(marker.encode() in edges for marker in MARKERS)
    if marked or numbers[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    first, second = sorted(number % (n + 1) for number in numbers[:2])

    def place(characters: int) -> int:
        """Where this many characters end, in bytes."""
        at = int(np.searchsorted(ends, characters))
        inside = characters - (ends[at - 1] if at else 0)
        return sum(map(len, parts[:at])) + len(parts[at].decode()[:inside].encode())

    a, b = place(first), place(second)
    prefix, middle, suffix = packed[:a].decode(), packed[a:b].decode(), packed[b:].decode()
    if numbers[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(df: DataFrame, id_col: str, text_col: str, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every whole text for training to fill in its middle.

    Returns ``id_col``, n (characters), form, prefix_chars, middle_chars and
    output.  Form is psm (prefix, suffix, middle), spm (suffix first) or plain:
    the text as it is, with null lengths.  Empty and null texts (output "") and
    texts that hold a marker are always plain.  Cuts and form follow from
    ``seed`` and the id alone: equal rows give equal results, and a null id
    counts as an empty one."""
    schema = (f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, "
              "n long, form string, prefix_chars long, middle_chars long, output string")

    def start():
        known = Remembered(_summary, REMEMBERED_CHUNKS)

        def work(keys, texts):
            rows = []
            for key, text in zip(keys, texts, strict=True):
                digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
                numbers = [int.from_bytes(digest[at : at + 4]) for at in (0, 4, 8, 12)]
                rows.append((key, *_rearranged(text, numbers, known, plain_percent, suffix_first_percent)))
            return zip(*rows, strict=True)
        return work

    return map_columns(df.select(id_col, text_col), schema, start)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    part = F.split(output, "|".join(MARKERS), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents, restore them, and list lengths and digests."""
    rows = fill_in_middle(read_table(spark, folder, "documents"), "doc_id", "text")
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
