"""PNG decoding and picture classification on small pictures that the tests encode themselves."""

import hashlib
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from herdlens import schemas
from herdlens.operators import scoring
from herdlens.sources.images import decode_images, decoded_parts, read_png
from herdlens.streaming.images import classify_pictures, publish_pictures


def png(pixels, kind=0):
    """Encode (height, width, channels) bytes with one of the five line filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    here, left, up, corner = padded[1:, 1:], padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]
    guess = left + up - corner
    near = np.stack([np.abs(guess - v) for v in (left, up, corner)]).argmin(axis=0)
    expected = [0 * here, left, up, (left + up) // 2, np.choose(near, [left, up, corner])][kind]
    lines = ((here - expected) % 256).astype(np.uint8).reshape(height, -1)
    data = b"".join(bytes([kind]) + line.tobytes() for line in lines)
    header = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0)
    chunks = [(b"IHDR", header), (b"IDAT", zlib.compress(data)), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body)) for name, body in chunks)


@pytest.fixture(scope="module")
def pixels():
    return np.random.default_rng(1).integers(0, 256, (40, 33, 4), np.uint8)


@pytest.mark.parametrize("kind", range(5))
@pytest.mark.parametrize("channels", [1, 3, 4])
def test_png_round_trip(pixels, kind, channels):
    shown = pixels[:, :, :channels]
    want = np.repeat(shown, 3, axis=2) if channels == 1 else shown[:, :, :3]
    assert (read_png(png(shown, kind)) == want).all()
    assert read_png(png(shown, kind)[:-20]) is None


@pytest.fixture(scope="module")
def rows(spark, pixels):
    contents = {"rgb": png(pixels[:, :, :3], 4), "rgba": png(pixels, 1), "tiny": png(pixels[:31, :, :3]), "cut": png(pixels)[:500],
                "text": b"no picture", "empty": b"", "none": None}
    return spark.createDataFrame([(name, None, None, None, content) for name, content in contents.items()], schemas.IMAGES)


def test_decoded_pictures_leave_in_small_parts(pixels):
    batch = pa.RecordBatch.from_pydict({"image_id": list("abcde"), "content": [png(pixels[:, :, :3])] * 4 + [None]})
    parts = list(decoded_parts(batch, "image_id", "content", size=2 * 40 * 33 * 3))
    assert [part.column("image_id").to_pylist() for part in parts] == [["a", "b"], ["c", "d"], ["e"]]
    assert [len(row["data"]) for part in parts for row in part.column("image").to_pylist()] == [40 * 33 * 3] * 4 + [0]


def test_prepared_pictures_match_numpy(rows, pixels):
    prepared, aside = scoring.prepare_images(decode_images(rows))
    ready = {r["origin"]: r for r in prepared.collect()}
    assert set(ready) == {"rgb", "rgba"}
    assert {r["pixel_hash"] for r in ready.values()} == {hashlib.sha256(pixels[:, :, :3].tobytes()).hexdigest()}
    tensor = np.array(ready["rgb"]["tensor"]).reshape(3, 224, 224)
    corner = (pixels[0, 0, :3] / 255 - scoring.IMAGE_MEAN) / scoring.IMAGE_STD
    assert np.allclose(tensor[:, 0, 0], corner, atol=1e-5)
    assert {r["origin"]: r["reason"] for r in aside.collect()} == {
        "tiny": "too_small", "cut": "undecodable", "text": "undecodable", "empty": "undecodable", "none": "undecodable"}


def test_published_pictures_survive_a_restart(spark, rows, pixels, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows.write.parquet(source)
    model = scoring.cosine_model(dim=3)
    for _ in range(2):
        publish_pictures(classify_pictures(spark.readStream.schema(schemas.IMAGES).parquet(source), model), out)
    messages = {r["image_id"]: r for r in spark.read.parquet(f"{out}/messages").collect()}
    assert spark.read.parquet(f"{out}/messages").count() == len(messages) == 7
    x = (pixels[:, :, :3].mean(axis=(0, 1)) / 255 - scoring.IMAGE_MEAN) / scoring.IMAGE_STD
    odds = np.exp(np.array(model.weights) @ x)
    assert messages["rgb"]["species_id"] == messages["rgba"]["species_id"] == odds.argmax()
    assert messages["rgb"]["confidence"] == pytest.approx(odds.max() / odds.sum())
    assert messages["cut"]["topic"] == "fish-images-dlq" and messages["text"]["content"] == b"no picture"
