"""Image lists with readable, missing, empty and broken files, all made up for the test."""

from __future__ import annotations

import random
import struct
import zlib

from kestrel.ml.common import ModelRegistry
from kestrel.plans.image_models import classify_images
from kestrel.sources.images import import_images


def png(height, width, kind, data):
    def chunk(name, body):
        return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, kind, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(data)) + chunk(b"IEND", b""))


def test_every_listed_file_gives_one_row(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "grey.png").write_bytes(png(2, 3, 0, b"\0\x00\x0a\x14" b"\0\x1e\x28\x32"))
    (tmp_path / "a b" / "é+1%20.png").write_bytes(png(1, 1, 2, b"\0\x1e\x3c\x5a"))
    (tmp_path / "empty.png").write_bytes(b"")
    (tmp_path / "broken.png").write_bytes(png(9, 9, 0, b"")[:40])
    (tmp_path / "unlisted.png").write_bytes(b"x")
    rows = [(1, f"{tmp_path}/grey.png"), (2, f"file://{tmp_path}/grey.png"), (3, f"file:{tmp_path}/a b/é+1%20.png"),
            (4, f"{tmp_path}/empty.png"), (5, f"{tmp_path}/broken.png"), (6, f"{tmp_path}/none.png"), (7, "/no/such/folder/x.png"), (8, None)]
    got = {r.id: r for r in import_images(spark, spark.createDataFrame(rows, "id int, uri string"), "uri").collect()}
    assert len(got) == 8
    assert all((got[i].width, got[i].height, got[i].brightness, got[i].error) == (3, 2, 25.0, None) for i in (1, 2))
    assert (got[3].width, got[3].height, got[3].brightness, got[3].error) == (1, 1, 60.0, None)
    assert [got[i].error for i in (5, 4, 6, 7, 8)] == ["not an image"] + ["missing or empty file"] * 3 + ["no file is named"]
    assert all(got[i].width is None and got[i].brightness is None for i in (4, 5, 6, 7, 8))


def test_a_classifier_learns_from_pixels(spark, tmp_path):
    rng = random.Random(4)
    rows = [(400, "dark", f"{tmp_path}/none.png")]
    for i in range(200):  # widths differ; the brighter half names the image
        half = rng.randint(2, 40)
        label = rng.choice(["left", "right"])
        bright, dark = (bytes(rng.randint(a, b) for _ in range(half)) for a, b in ((90, 255), (0, 160)))
        (tmp_path / f"{i}.png").write_bytes(png(1, 2 * half, 0, b"\0" + (bright + dark if label == "left" else dark + bright)))
        rows.append((i, label, f"{tmp_path}/{i}.png"))
    listed = spark.createDataFrame(rows, "id int, label string, uri string")
    models = ModelRegistry(spark, f"{tmp_path}/models")
    got = classify_images(spark, listed, "id", "uri", models).toPandas()
    assert got[got.id == 400].error.item() and len(got) == 201
    unseen = got[got.split == "test"]
    assert (unseen.predicted == unseen.label).mean() > max(0.8, unseen.label.value_counts(normalize=True).max())
    assert [r.version for r in models.list().collect()] == [1]
