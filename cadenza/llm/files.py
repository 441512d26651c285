"""Binary files that tasks write to and read from the shared checkpoint folder.

Each attempt of a task writes under a name of its own, and a file belongs to a result only if
its name is in the rows that Spark committed.  A lost executor or a repeated attempt thus
leaves at most an unnamed file behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cadenza.session import new_run_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh shared folder for one run, as a URI that every executor can open."""
    path = new_run_dir(spark, job)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def arrow_uri(folder: str) -> str:
    """``folder`` as Arrow spells it: Hadoop's names for S3 become s3, and local folders get an empty host."""
    scheme, _, rest = folder.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"file:///{rest.lstrip('/')}" if scheme == "file" else folder


def open_store(folder: str):
    """The file system of ``folder`` and its path there."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(arrow_uri(folder))
    store.create_dir(path, recursive=True)
    return store, path


def new_name(suffix: str) -> str:
    return f"{uuid.uuid4().hex}{suffix}"
