"""Shingles of many texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from herdlens.llm.shingles import NOT_WORD

BATCH_CHARS = 4_000_000
OUTLINE_BITS = 512


def by_length(batch: pa.RecordBatch, column: str = "text", chars: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds a bounded amount of text, or one long text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > chars:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def outlines(elements: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """For every set of distinct elements, which of 512 bins hold an odd number of them: shape (sets, 8), 64 bins a number.

    Each element that only one of two sets has changes one bin, so two sets differ in at
    least as many elements as their outlines do in bins.
    """
    bins = owner * OUTLINE_BITS + (elements % np.uint64(OUTLINE_BITS)).astype(np.int64)
    odd = np.bincount(bins, minlength=sets * OUTLINE_BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(sets, OUTLINE_BITS // 64)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def counted_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words with their counts and the row of their text.

    Words are lower-cased runs of letters and digits. A text of fewer words is one
    shingle of all of them; a text without words has none.
    """
    pieces = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_WORD)
    words = pc.list_flatten(pieces)
    row = pc.list_parent_indices(pieces).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(words, "")
    row = row[filled.to_numpy(zero_copy_only=False)].astype(np.int64)
    coded = words.filter(filled).dictionary_encode()
    if not len(row):
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64)
    hashes = _string_hashes(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]

    n = len(row)
    total = np.bincount(row)[row]
    start = np.searchsorted(row, row)
    place = np.arange(n) - start
    grams = hashes.copy()
    for k in range(1, size):
        inside = place + k < total
        grams[inside] = mix(grams[inside] * np.uint64(31) + hashes[np.flatnonzero(inside) + k])
    whole = place <= np.maximum(total - size, 0)
    grams, row = grams[whole], row[whole]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    first = np.flatnonzero(np.concatenate([[True], (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])]))
    return grams[first], np.diff(np.append(first, len(grams))).astype(float), row[first]


def char_runs(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters, text by text, and how many each text has.

    A shorter text is a single run. Repeated runs stay.
    """
    data = pc.cast(texts, pa.large_string())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    values = np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    begins = np.append((values & 0xC0) != 0x80, [True] * 3)
    begins[offsets[:-1]] = True
    at = np.flatnonzero(begins[:len(values)])
    chars = values[at].astype(np.uint64)
    if len(at) < len(values):
        wide = np.flatnonzero(chars >= 0x80)
        values, inside = np.append(values, np.zeros(3, np.uint8)), np.ones(len(wide), bool)
        for k in range(1, 4):
            inside &= ~begins[at[wide] + k]
            chars[wide] = np.where(inside, chars[wide] << np.uint64(8) | values[at[wide] + k], chars[wide])

    # Zeros after each text keep its runs apart from the next text's.
    lengths = np.diff(np.searchsorted(at, offsets))
    gap = size - 1
    counts = np.maximum(lengths - gap, 1)
    ends = np.cumsum(lengths + gap)[:, None]
    n = len(chars) + gap * len(lengths)
    filled, whole = np.ones(n, bool), np.ones(n, bool)
    filled[ends - 1 - np.arange(gap)] = False
    beyond = np.arange(2 * gap)
    whole[(ends - 1 - beyond)[beyond < (lengths + gap - counts)[:, None]]] = False
    padded = np.zeros(n + gap, np.uint64)
    padded[:n][filled] = chars
    codes = padded[:n].copy()
    for k in range(1, size):
        codes *= np.uint64(0x100000001B3)
        codes += padded[k:n + k]
    return mix(codes[whole]), counts


def _string_hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of distinct strings, from their bytes and places."""
    data = pc.cast(strings, pa.large_string())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    values = np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    place = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    parts = mix((values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + mix(place.astype(np.uint64)))
    return mix(np.add.reduceat(parts, offsets[:-1] - offsets[0]) + np.diff(offsets).astype(np.uint64))
