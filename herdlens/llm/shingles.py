"""Words, word shingles and line shingles as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8

NOT_WORD = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, in order; NULL text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it often in ``body``.

    The optimiser may copy a column's expression into every place that uses it; inside
    a lambda over the same array, that would repeat the work for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def runs(items: Column, size: int) -> Column:
    """Distinct hashes of all runs of ``size`` items; fewer items are a single run."""
    def hashed(a: Column) -> Column:
        grams = F.transform(a, lambda x, i: F.xxhash64(x, *[F.get(a, i + k) for k in range(1, size)]))
        return F.array_distinct(F.slice(grams, 1, F.greatest(F.size(a) - F.lit(size - 1), F.lit(1))))
    return let(items, hashed)


def word_shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of all runs of ``size`` words of a text."""
    return runs(word_hashes(text), size)


def explode_rows(array: Column) -> Column:
    """``explode_outer``: unlike ``explode``, it makes the optimiser compute the array once, not
    also for a filter. Drop the NULL that an empty array gives."""
    return F.explode_outer(array)
