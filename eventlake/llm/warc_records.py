"""WARC archives of web pages, written and read in chunks.

Pages with the same payload are stored once: the one with the smallest id as a
response, the others as revisits that refer to it. Reading turns an archive into
rows of one chunk each, (record, chunk number, bytes), with the payload's length
and digest so far. A payload of any size thus passes through memory in pieces,
and the last chunk of a record tells its full length and digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.stored import stored
from eventlake.session import run_dir

CHUNK_BYTES = 1 << 20
_URN = "urn:page:"
CHUNK_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, chunk_no int, is_last boolean, "
    "data binary, bytes_so_far long, digest_so_far string"
)


def base32_digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def mark_revisits(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` (SHA-1, hexadecimal) and, for a revisit, ``refers_to``.

    Payloads under ``smallest_revisit`` bytes are never revisits. A null html is
    an empty payload. Rows that repeat the smallest id of a payload are all
    responses; so are rows without an id when no row of their payload has one.
    """
    payload = F.encode(F.coalesce(pages["html"], F.lit("")), "UTF-8")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # Aggregation on the digest sends one row per payload and task, however often a payload occurs.
    first = rows.where(F.octet_length("payload") >= smallest_revisit).groupBy("digest").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
    repeated = first.where("_n > 1").drop("_n")
    later = ~F.col("page_id").eqNullSafe(F.col("_first")) & F.col("_first").isNotNull()
    return rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(later, F.col("_first"))).drop("_first")


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> tuple[bytes, bytes]:
    """The head of a WARC record, and its payload; a revisit keeps only the head of the response."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = b"" if revisit else payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_URN}{'' if pd.isna(page_id) else int(page_id)}>",
        "WARC-Date: 1970-01-01T00:00:00Z",  # the pages carry no time of capture
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(body)}",
    ]
    if url is not None:
        fields.insert(4, "WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        fields += [
            f"WARC-Refers-To: <{_URN}{int(refers_to)}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + http, body


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``mark_revisits`` rows as one gzipped archive per task; returns the archives' paths.

    Each record is a gzip member of its own. A task that runs again writes another
    file; only the files that the returned table names belong to the result.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        with store.open_output_stream(name, compression=None) as out:
            for rows in batches:
                for row in rows.itertuples(index=False):
                    head, body = _record(row.page_id, row.url, row.payload, row.digest, row.refers_to)
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
                        member.write(head)
                        for at in range(0, len(body), CHUNK_BYTES):
                            member.write(body[at : at + CHUNK_BYTES])
                        member.write(b"\r\n\r\n")
        yield pd.DataFrame({"path": [path]})

    columns = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return columns.mapInPandas(write, "path string")


def _fields(stream) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name; the first line is under an empty name."""
    fields = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The records of an uncompressed archive stream as chunk rows, in the order of ``CHUNK_SCHEMA``."""

    def page_of(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix(_URN)
        return int(number) if number else None

    while (warc := _fields(stream))[""]:
        http = _fields(stream)
        revisit = warc["warc-type"] == "revisit"
        length = int(http["content-length"])
        about = (page_of(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], page_of(warc.get("warc-refers-to")))
        if revisit:  # the length and digest are those of the page referred to
            yield *about, 0, True, None, length, warc["warc-payload-digest"].removeprefix("sha1:")
        else:
            sha1, seen, number = hashlib.sha1(), 0, 0
            while seen < length or not number:
                data = stream.read(min(chunk_bytes, length - seen))
                if len(data) < min(chunk_bytes, length - seen):
                    raise EOFError(f"the archive ends inside the record of page {about[0]}")
                sha1.update(data)
                seen += len(data)
                yield *about, number, seen == length, data, seen, base32_digest(sha1)
                number += 1
        stream.readline(), stream.readline()


def read_archives(paths: DataFrame, chunk_bytes: int = CHUNK_BYTES, batch_bytes: int = 16 << 20) -> DataFrame:
    """The chunk rows (``CHUNK_SCHEMA``) of the archives that ``paths`` names in its column ``path``."""
    names = [column.split()[0] for column in CHUNK_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in read_chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[6] or b"") + 200
                        if size >= batch_bytes:
                            yield _frame(rows, names)
                            rows, size = [], 0
                    if rows:
                        yield _frame(rows, names)

    return paths.mapInPandas(read, CHUNK_SCHEMA)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as WARC archives and return their chunk rows, read back from the files."""
    target = folder or run_dir(spark, "warc")
    written = stored(write_archives(mark_revisits(pages), f"{target}/archives"), "warc-paths")
    # One archive for each task: Spark would put the few short rows of this table together.
    return read_archives(written.repartition(max(1, written.count())))
