import os

import pytest


def test_scan_images_lists_store(spark, tmp_path):
    from detframe.sources.images import scan_images
    store = tmp_path / "store" / "images"
    store.mkdir(parents=True)
    (store / "0000000001.png").write_bytes(b"\x89PNG made-up image bytes")
    (store / "notes.txt").write_text("made-up stray file")
    got = [(r.image_id, r.key, r.size, bytes(r.content)) for r in scan_images(spark, str(tmp_path / "store")).collect()]
    assert got == [("0000000001", "images/0000000001.png", 24, b"\x89PNG made-up image bytes")]
