"""Folders that tasks open through Arrow."""

from __future__ import annotations

from cadenza.llm.files import arrow_uri, open_store


def test_folders_are_spelled_as_arrow_expects():
    assert arrow_uri("s3a://bucket/checkpoints/run") == "s3://bucket/checkpoints/run"
    assert arrow_uri("hdfs://host:8020/run") == "hdfs://host:8020/run"
    assert arrow_uri("file:/data/run") == arrow_uri("file:///data/run") == "file:///data/run"


def test_a_local_folder_is_made(tmp_path):
    store, path = open_store(f"file:{tmp_path}/new")
    with store.open_output_stream(f"{path}/a") as out:
        out.write(b"x")
    assert (tmp_path / "new" / "a").read_bytes() == b"x"
