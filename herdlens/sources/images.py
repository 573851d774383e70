"""Pictures stored as PNG bytes, decoded to the layout of Spark's image source."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

IMAGE = pa.struct([("origin", pa.string()), ("height", pa.int32()), ("width", pa.int32()), ("nChannels", pa.int32()),
                   ("mode", pa.int32()), ("data", pa.binary())])
BGR_BYTES = 16
PICTURES_PER_BATCH = 16
DECODED_BYTES = 16_000_000

# Channels by PNG colour type: grey, RGB, grey with alpha, RGB with alpha.
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def decode_images(images: DataFrame, id_col: str = "image_id", content_col: str = "content") -> DataFrame:
    """Add the column ``image``: the decoded picture, whose origin is the row's id.

    Grey fills all three channels and alpha is left out, so equal pixels give equal
    data. Content that can't be decoded (NULL, cut short, no PNG) has height 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from decoded_parts(batch, id_col, content_col)

    return images.mapInArrow(run, StructType([*images.schema.fields, StructField("image", from_arrow_type(IMAGE))]))


def decoded_parts(batch: pa.RecordBatch, id_col: str, content_col: str, size: int = DECODED_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts with about ``size`` bytes of decoded pictures, or one larger picture.

    Pictures are many times larger than their files, so a whole batch of them may not fit in memory.
    """
    start, held, rows = 0, 0, []
    for i, (name, content) in enumerate(zip(batch.column(id_col), batch.column(content_col)), 1):
        rgb = read_png(content.as_py())
        height, width = (0, 0) if rgb is None else rgb.shape[:2]
        data = b"" if rgb is None else rgb[:, :, ::-1].tobytes()
        rows.append({"origin": name.as_py(), "height": height, "width": width, "nChannels": 3, "mode": BGR_BYTES, "data": data})
        held += len(data)
        if held >= size or i == batch.num_rows:
            part = batch.slice(start, i - start)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, IMAGE)], [*part.schema.names, "image"])
            start, held, rows = i, 0, []


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = PICTURES_PER_BATCH) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches, so that work on pictures holds few of them at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def read_png(content: bytes | None) -> np.ndarray | None:
    """RGB pixels (height, width, 3) of an 8-bit PNG without interlacing; None if it is anything else or incomplete."""
    if not content or content[:8] != b"\x89PNG\r\n\x1a\n":
        return None
    header, packed, at, name = b"", b"", 8, b""
    while name != b"IEND":
        if at + 12 > len(content):
            return None
        length, name = struct.unpack(">I4s", content[at:at + 8])
        body, check = content[at + 8:at + 8 + length], content[at + 8 + length:at + 12 + length]
        if len(check) < 4 or zlib.crc32(name + body) != int.from_bytes(check, "big"):
            return None
        header, packed = (body if name == b"IHDR" else header), packed + (body if name == b"IDAT" else b"")
        at += 12 + length
    if len(header) != 13:
        return None
    width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", header)
    channels = CHANNELS.get(colour)
    if depth != 8 or interlaced or not channels or not width or not height:
        return None
    try:
        lines = np.frombuffer(zlib.decompress(packed), np.uint8)
    except zlib.error:
        return None
    if len(lines) != height * (1 + width * channels):
        return None
    pixels = _unfilter(lines.reshape(height, -1), channels).reshape(height, width, channels)
    return pixels[:, :, :3] if channels >= 3 else np.repeat(pixels[:, :, :1], 3, axis=2)


def _unfilter(lines: np.ndarray, step: int) -> np.ndarray:
    """Turn stored differences back into values; each line names its filter in its first byte."""
    out = np.zeros((len(lines) + 1, lines.shape[1] - 1), np.uint8)
    for y, line in enumerate(lines):
        kind, delta, above = line[0], line[1:], out[y]
        if kind == 1:
            out[y + 1] = np.cumsum(delta.reshape(-1, step), axis=0, dtype=np.uint8).ravel()
        elif kind in (3, 4):
            out[y + 1] = _from_neighbours(delta.tolist(), above.tolist(), step, paeth=kind == 4)
        else:
            out[y + 1] = delta + above if kind == 2 else delta
    return out[1:]


def _from_neighbours(delta: list[int], above: list[int], step: int, paeth: bool) -> list[int]:
    """Values predicted from the left and upper neighbours: by their mean, or by the closest to left + up - corner."""
    row = [0] * step
    corners = [0] * step + above
    for i, (change, up) in enumerate(zip(delta, above)):
        left, corner = row[i], corners[i]
        if paeth:
            guess = min((left, up, corner), key=lambda v: abs(left + up - corner - v))
        else:
            guess = (left + up) // 2
        row.append((change + guess) & 255)
    return row[step:]
