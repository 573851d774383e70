"""Byte-level BPE encoding and decoding with a given vocabulary."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

# How the vocabulary's texts are split before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for texts of ASCII characters.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""

# White space to Python's engine only, not to the pattern.
SEPARATORS = re.compile(r"[\x1c-\x1f]")

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
CHARS_AT_ONCE = 1_000_000
PIECES_AT_ONCE = 200_000
KNOWN_PIECES = 1_000_000
TEXTS_AT_ONCE = 500
NO_RANK = 1 << 31

Ranks = dict[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Read a rank file: one token in base64 and its rank on each line.

    The default is the English vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: Ranks) -> tuple[int, ...]:
    """Encode one piece of text: merge the adjacent pair of lowest rank, leftmost first, until none is left.

    A segment tree over the byte positions holds the rank of the pair that begins at
    each live token, together with its position, so that its root is the
    leftmost pair of lowest rank. A merge changes three leaves. Time grows as
    n log n with the length of the piece.
    """
    if piece in ranks:
        return (ranks[piece],)
    rank_of = ranks.get
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    none = NO_RANK * leaves
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        tree[leaves + i] = rank_of(piece[i:i + 2], NO_RANK) * leaves + i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while (best := tree[1]) < none:
        left = best % leaves
        right = ends[left]
        end = ends[left] = ends[right]
        changed = [(right, none), (left, none)]
        if end < n:
            before[end] = left
            changed[1] = left, rank_of(piece[left:ends[end]], NO_RANK) * leaves + left
        if left:
            i = before[left]
            changed.append((i, rank_of(piece[i:end], NO_RANK) * leaves + i))
        for i, value in changed:
            node = leaves + i
            tree[node] = value
            while node > 1:
                beside = tree[node ^ 1]
                node >>= 1
                if beside < value:
                    value = beside
                if tree[node] == value:
                    break
                tree[node] = value
    tokens, i = [], 0
    while i < n:
        tokens.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return tuple(tokens)


class Pieces(dict):
    """Token ids of the pieces met so far; a new piece is encoded when it is first asked for."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = merge(piece.encode("utf-8"), self.ranks)
        if len(self) < KNOWN_PIECES:
            self[piece] = ids
        return ids


class Codec:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, ranks: Ranks, pattern: str = PATTERN):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = Pieces(ranks)
        self.split = regex.compile(pattern)
        # ASCII texts, split by the same pattern, take half the time with the standard library's engine.
        self.split_ascii = re.compile(ASCII_PATTERN) if pattern == PATTERN else None

    def encode(self, text: str) -> list[int]:
        plain = self.split_ascii is not None and text.isascii() and not SEPARATORS.search(text)
        split = self.split_ascii if plain else self.split
        if len(text) < CHARS_AT_ONCE:
            return list(chain.from_iterable(map(self.pieces.__getitem__, split.findall(text))))
        found, ids = split.finditer(text), []
        while some := [m.group() for m in islice(found, PIECES_AT_ONCE)]:
            ids.extend(chain.from_iterable(map(self.pieces.__getitem__, some)))
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


# Codecs of this Python process, by vocabulary, so that later tasks know the pieces met before.
_codecs: dict[str, Codec] = {}


def map_texts(docs: DataFrame, ranks: Ranks, function: Callable[[Codec, str], tuple], schema: str,
              id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Apply ``function`` of a codec and a text to every text: ``id`` and the columns of ``schema``.

    NULL text counts as empty. Rows map one to one, repeated ones too.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = StructType([rows.schema["id"], *StructType.fromDDL(schema).fields])
    target = to_arrow_schema(fields)
    name = hashlib.md5(pattern.encode() + b"".join(ranks)).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codecs.get(name) or _codecs.setdefault(name, Codec(ranks, pattern))
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                made = zip(*[function(codec, text or "") for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *[pa.array(c, f.type) for c, f in zip(made, list(target)[1:])]], fields.names)

    return rows.mapInArrow(run, fields)


def encode(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Token ids of every text: ``id``, ``ids`` (array of int).

    Each match of ``pattern`` is encoded on its own, and strings that look like special
    tokens are ordinary text. Empty and NULL texts have no ids.
    """
    return map_texts(docs, ranks, lambda codec, text: (codec.encode(text),), "ids array<int>", id_col, text_col, pattern)


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """The bytes that ``ids`` stand for: ``id``, ``bytes``. NULL ids decode to nothing; an unknown id is an error."""
    rows = encoded.select("id", "ids")
    tokens = {rank: token for token, rank in ranks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [b"".join(map(tokens.__getitem__, ids or ())) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.binary())], ["id", "bytes"])

    return rows.mapInArrow(run, StructType([rows.schema["id"], StructField("bytes", BinaryType())]))


def round_trips(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass: ``id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    The first digest is that of the decimal ids joined by a space.
    """
    def digest(codec: Codec, text: str) -> tuple[int, str, str]:
        ids = codec.encode(text)
        return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(codec.decode(ids)).hexdigest())

    return map_texts(docs, ranks, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)
