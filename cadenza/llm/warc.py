"""Web pages as WARC archives: writing, normalising monolithic gzip files, and reading by offset.

A WARC file compressed as one gzip stream can only be read from its start.  The normaliser
inflates such a stream once, writes every record as a gzip member of its own, and lists each
record's offset in a sidecar index, so that any record can then be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import attach_groups, saved, table
from cadenza.llm.files import new_folder, new_name, open_store

INDEX = "file string, offset long, length long"
PAGE = "urn:page:"
CHUNK = 1 << 20


def record(page_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record with an HTTP response; a revisit has the response's headers and no payload."""
    sha1 = hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Concurrent-To: <{PAGE}{page_id}>",
        f"WARC-Target-URI: {' '.join(url.split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{sha1}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to:
        head[3:3] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def headers(block: bytes) -> dict[str, str]:
    lines = block.decode(errors="replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def inflate(source, size: int = CHUNK) -> Iterator[bytes]:
    """Decompressed chunks of a gzip file with one or more members, at most ``size`` bytes each."""
    stream = zlib.decompressobj(31)
    while data := source.read(size):
        while data:
            if stream.eof:
                stream = zlib.decompressobj(31)
            yield stream.decompress(data, size)
            data = stream.unconsumed_tail or stream.unused_data
    if not stream.eof and (rest := stream.flush()):
        yield rest


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from a stream of bytes; holds one record at a time."""
    held = bytearray()
    need = None
    for chunk in chunks:
        held += chunk
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends inside a record")


def parse(raw: bytes) -> dict:
    """What one record says of its page; a response's digest and length are taken from its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: fields[name].strip("<>").removeprefix(PAGE) if name in fields else None
    sha1, length = fields["warc-payload-digest"].removeprefix("sha1:"), int(headers(http)["content-length"])
    if fields["warc-type"] == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (sha1, length):
        raise ValueError(f"record of page {page('warc-concurrent-to')} does not match its digest")
    return {
        "page_id": page("warc-concurrent-to"),
        "payload_bytes": length,
        "payload_digest": sha1,
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "url": fields["warc-target-uri"],
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def revisited(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload another page already holds.

    Of equal payloads of at least ``min_bytes`` bytes the page with the largest ``page_id`` holds it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = saved(
        pages.where((F.octet_length("html") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha1(payload).alias("digest")),
        "page-digests",
    )
    groups = rows.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("members"))
    groups = saved(groups.where("members > 1"), "page-groups")
    return attach_groups(rows, groups, ["digest"], "members").where("page_id < refers_to").drop("members").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000) -> DataFrame:
    """Write a record for every row of ``pages`` into WARC files, each one gzip stream; returns their names.

    NULL html is an empty payload, and a NULL ``page_id`` or ``url`` an empty one.
    """
    again = revisited(pages, min_bytes).withColumnsRenamed({"page_id": "held_id", "digest": "held_digest"})
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).join(
        again, (F.col("page_id") == F.col("held_id")) & (F.sha1("payload") == F.col("held_digest")), "left"
    )
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name, count = new_name(".warc.gz"), 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as stream:
            for rows in batches:
                for row in rows.itertuples():
                    stream.write(record(row.page_id, row.url, row.payload, row.refers_to or None))
                count += len(rows)
        yield pd.DataFrame({"file": [name], "records": [count]})

    return saved(rows.select(text("page_id"), text("url"), "payload", text("refers_to")).mapInPandas(write, "file string, records long"), "warc-files")


def normalise_archives(files: DataFrame, folder: str, target: str) -> DataFrame:
    """Rewrite each gzip WARC of ``folder`` with one member per record and an index beside it.

    The file keeps its name in ``target``; <name>.idx lists offset and length of each member, a
    line each.  Returns the same as (file, offset, length).  Files are streamed, so memory is
    bounded by the largest record.
    """

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for name in rows["file"]:
                store, source = open_store(folder)
                _, path = open_store(target)
                rewritten, offset, index = new_name(".warc.gz"), 0, []
                with store.open_input_stream(f"{source}/{name}", compression=None) as f, store.open_output_stream(f"{path}/{rewritten}", compression=None) as out:
                    for raw in split_records(inflate(f)):
                        member = gzip.compress(raw, compresslevel=1, mtime=0)
                        out.write(member)
                        index.append((rewritten, offset, len(member)))
                        offset += len(member)
                with store.open_output_stream(f"{path}/{rewritten}.idx") as out:
                    out.write("".join(f"{at}\t{length}\n" for _, at, length in index).encode())
                yield pd.DataFrame(index, columns=["file", "offset", "length"])

    spread = files.select("file").repartition(max(1, files.count()), "file")
    return saved(spread.mapInPandas(normalise, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the indexed records one by one.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload);
    page ids are text, empty where the page had none.  A revisit's payload is NULL, and its
    length and digest are those of the payload it refers to.
    """
    schema = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string"
    names = [c.split()[0] for c in schema.split(", ")] + ["payload"] * payloads

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name = source = None
        for rows in batches:
            out = []
            for row in rows.itertuples():
                if row.file != name:
                    name, source = row.file, store.open_input_file(f"{path}/{row.file}")
                out.append(parse(gzip.decompress(source.read_at(row.length, row.offset))))
            yield pd.DataFrame(out, columns=names)

    return index.mapInPandas(read, schema + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all of ``pages``, normalise the archives and report what they give back.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to).
    """
    crawled, normal = new_folder(spark, "warc-crawled"), new_folder(spark, "warc-normal")
    files = write_archives(table(spark, tables, "pages"), crawled)
    records = read_records(normalise_archives(files, crawled, normal), normal, payloads=False)
    number = lambda c: F.nullif(F.col(c), F.lit("")).cast("long").alias(c)
    return records.select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
