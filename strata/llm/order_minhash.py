"""Document fingerprints that follow edit distance: Order MinHash in column expressions.

Plain MinHash compares sets of k-mers, so it can't see a changed order or a
changed number of repeats.  Order MinHash numbers the occurrences of each
k-mer (here of words), picks a few k-mers of minimal hash, and hashes the
picked ones as a tuple in the order they have in the text.

One hash per numbered k-mer serves all tuples: its top bits choose one of the
tuple slots, the rest ranks it there.  Everything is built from Spark's own
array functions; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SLOT_BITS = 6  # 64 tuples at most
POSITION_BITS = 31  # no array is longer
KMER_WORDS = 3
TUPLE_LENGTH = 2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hash_part(code: Column) -> Column:
    return F.shiftrightunsigned(code, POSITION_BITS)


def _coded(hashed: Column, position: Column) -> Column:
    """Hash in the upper bits and text position in the lower ones, so that codes sort by hash, then position."""
    return F.shiftleft(F.shiftrightunsigned(hashed, POSITION_BITS), POSITION_BITS).bitwiseOR(position.cast("long"))


def _slot(code: Column) -> Column:
    return F.shiftrightunsigned(code, 64 - SLOT_BITS)


def _opens(codes: Column, code: Column, at: Column, part: Callable[[Column], Column], distance: int = 1) -> Column:
    """Whether the code ``distance`` places before belongs to another group, or doesn't exist."""
    return (at < distance) | (part(F.get(codes, at - distance)) != part(code))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: up to 64 integers, one for each tuple slot that its k-mers reach.

    Equal texts have equal fingerprints.  Words are parted by single spaces and line
    ends; the last k-mers of a text are shorter, so texts of one or two words have some
    too.  Null counts as empty, and the empty text has a fingerprint of its own."""
    def kmers(words: Column) -> Column:
        further = range(1, KMER_WORDS)
        return F.sort_array(F.transform(words, lambda word, at: _coded(
            F.xxhash64(word, *[F.get(words, at + n) for n in further]), at)))

    def numbered(codes: Column) -> Column:
        """Later occurrences of a k-mer hashed anew with their number; equal ones lie side by side in text order."""
        later = F.filter(codes, lambda code, at: ~_opens(codes, code, at, _hash_part))
        return _let(later, lambda repeats: F.when(F.size(repeats) == 0, codes).otherwise(F.sort_array(F.concat(
            F.filter(codes, lambda code, at: _opens(codes, code, at, _hash_part)), renumbered(repeats)))))

    def renumbered(repeats: Column) -> Column:
        opening = F.filter(F.transform(repeats, lambda code, at: F.when(_opens(repeats, code, at, _hash_part), at)),
                           lambda at: at.isNotNull())
        numbers = _let(opening, lambda first: F.flatten(F.transform(first, lambda start, at: F.sequence(
            F.lit(1), F.coalesce(F.get(first, at + 1), F.size(repeats)) - start))))
        return _let(numbers, lambda number: F.transform(repeats, lambda code, at: _coded(
            F.xxhash64(_hash_part(code), F.get(number, at)), code.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)))))

    def tuples(ranked: Column) -> Column:
        smallest = F.filter(ranked, lambda code, at: _opens(ranked, code, at, _slot, TUPLE_LENGTH))
        return _let(smallest, lambda chosen: F.filter(F.transform(chosen, lambda code, at: F.when(
            _opens(chosen, code, at, _slot), in_text_order(chosen, code, at))), lambda value: value.isNotNull()))

    def signed(value: Column) -> Column:
        """An unsigned 32-bit value as the integer with the same bits."""
        return (value - F.when(value >= 1 << 31, 1 << 32).otherwise(0)).cast("int")

    def in_text_order(chosen: Column, code: Column, at: Column) -> Column:
        members = F.filter(F.slice(chosen, at + 1, TUPLE_LENGTH), lambda other: _slot(other) == _slot(code))
        ordered = F.sort_array(F.transform(members, lambda other: F.struct(
            other.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).alias("position"), _hash_part(other).alias("kmer"))))
        value = F.xxhash64(F.transform(ordered, lambda member: member["kmer"]))
        return signed(F.shiftleft(_slot(code), 32 - SLOT_BITS).bitwiseOR(
            F.shiftrightunsigned(value, 32 + SLOT_BITS)))

    words = F.split(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" ")), " ")
    return _let(_let(_let(words, kmers), numbered), tuples)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal tuples among the slots that either fingerprint fills, from 0 to 1."""
    def slots(values: Column) -> Column:
        return F.transform(values, lambda value: F.shiftrightunsigned(value, 32 - SLOT_BITS))

    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(slots(one), slots(other)))


def as_text(values: Column) -> Column:
    """A fingerprint in hexadecimal digits, eight for each tuple."""
    return F.array_join(F.transform(values, lambda value: F.substring(F.lpad(F.hex(value), 16, "0"), 9, 8)), "")
