"""Column expressions for words and word shingles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
_SPACE = r"\x20\x09-\x0D"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.array_remove(F.split(null_to_empty(text), f"[{_SPACE}]+"), "")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, as defined by ``words``."""
    return F.regexp_count(null_to_empty(text), F.lit(f"[^{_SPACE}]+")).cast("bigint")


def shingle_hashes(text: Column | str, length: int) -> Column:
    """Return a 64-bit hash of each shingle of ``length`` lowercased words. Shorter or empty texts form one shingle."""

    def hash_shingles(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(word_hashes) - length, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(word_hashes, start + i) for i in range(length))
            ),
        )

    return once(
        F.transform(words(F.lower(text)), lambda word: F.xxhash64(word)), hash_shingles
    )
