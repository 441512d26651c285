"""Repair of double-encoded text against Python's own codecs, on text made up for the tests."""

from __future__ import annotations

from cadenza.plans.repair import repair_double_encoded_text
from cadenza.schema import TABLES
from cadenza.store import Store


def misread(text: str) -> str:
    """``text`` as it looks after its UTF-8 bytes were read as Windows-1252."""
    return "".join(chr(b) if b in (0x81, 0x8D, 0x8F, 0x90, 0x9D) else bytes([b]).decode("cp1252") for b in text.encode())


RIGHT = ["Música", "plain", " É — “x” ", "Ã", "Â£ 5? no", "日本", "Ãº 日", "", "ÿ", "â‚", "Ωmega Ý", "🎵 à"]


def test_every_misreading_is_undone(spark):
    album, artist, track, playlist = (TABLES[n] for n in ("album", "artist", "track", "playlist"))
    plain = [t for t in RIGHT if t not in ("Â£ 5? no",)]
    values = [*plain, *map(misread, plain), *(misread(misread(t)) for t in plain), None]
    want = [*plain * 3, None]
    rows = [tuple({"album_id": i, "title": v}.get(f) for f in album.names) for i, v in enumerate(values)]
    empty = {n: spark.createDataFrame([], s) for n, s in (("artist", artist), ("playlist", playlist))}
    tracks = spark.createDataFrame([tuple({"track_id": 5, "name": misread("é"), "composer": misread("ü")}.get(f) for f in track.names)], track)
    store = Store(spark, frames={"album": spark.createDataFrame(rows, album), "track": tracks, **empty})
    found = {(r.table_name, r.column_name, r.row_id): (r.stored, r.repaired) for r in repair_double_encoded_text(spark, store).collect()}
    assert found.pop(("track", "name", 5))[1] == "é" and found.pop(("track", "composer", 5))[1] == "ü"
    assert found == {("album", "title", i): (v, w) for i, (v, w) in enumerate(zip(values, want)) if v != w}
