"""Web archives whose records are compressed one by one with a dictionary of their own kind."""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators.components import settled
from questlog.session import ship_package

#: The skippable frame in which an archive carries its dictionary.
DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Decide which pages (``page_id, url, html``) are stored and which refer to an equal one.

    Of equal payloads of at least ``least_bytes``, the one with the smallest id is the
    response and the others revisit it. Adds ``payload`` (UTF-8; a null page is empty),
    ``payload_digest`` and ``refers_to``, null for responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    found = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    long = found.where(F.length("payload") >= least_bytes)
    firsts = long.groupBy(F.col("payload_digest").alias("d")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = settled(firsts.where("n > 1").select("d", "first"))
    revisits = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return found.join(firsts, F.col("payload_digest") == F.col("d"), "left").withColumn("refers_to", revisits).drop("d", "first")


def record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone."""
    body = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    kind = "response" if row["refers_to"] is None else "revisit"
    block = http + body if kind == "response" else http
    url = " ".join((row["url"] or "about:blank").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train(records: list[bytes], size: int, piece: int = 4096) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of at most ``size`` bytes, from pieces of all records; none if they are too few.

    The pieces are spread evenly over the archive and make up about 50 times ``size``.
    """
    total = sum(map(len, records))
    pieces = [r[at : at + piece] for r in records for at in range(0, len(r), piece)]
    try:
        return zstandard.train_dictionary(min(size, total // 8), pieces[:: max(1, total // (50 * size))], k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


def pack(records: list[bytes], dictionary_bytes: int = 64 << 10, level: int = 3) -> bytes:
    """The bytes of one archive: the dictionary in a skippable frame, then a frame for each record."""
    own = train(records, dictionary_bytes)
    out = []
    if own:
        raw = zstandard.ZstdCompressor(level=level).compress(own.as_bytes())
        out.append(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compress = zstandard.ZstdCompressor(level=level, dict_data=own).compress
    return b"".join([*out, *map(compress, records)])


def unpack(archive: bytes) -> Iterator[dict]:
    """The records of an archive, header names in lower case, ``block`` holding the content."""
    own, start = None, 0
    if archive[:4] == struct.pack("<I", DICTIONARY_FRAME):
        start = 8 + struct.unpack_from("<I", archive, 4)[0]
        own = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(archive[8:start]))
    reader = zstandard.ZstdDecompressor(dict_data=own).stream_reader(memoryview(archive)[start:], read_across_frames=True)
    stream = io.BufferedReader(reader)
    while stream.readline():
        found = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            found[name.lower()] = value
        found["block"] = stream.read(int(found["content-length"]))
        stream.read(4)
        yield found


def write_archives(marked: DataFrame, folder: str, date: str, *, archive_bytes: int = 32 << 20) -> None:
    """Write ``mark_revisits`` pages as ``*.warc.zst`` files of about ``archive_bytes`` before compression.

    A task writes its pages in order of id under names that depend on the task alone,
    each file moved into place when complete: a task that runs again replaces its files.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        task, held, size, n = TaskContext.get(), [], 0, 0

        def save() -> None:
            name = f"{root}/pages-{task.partitionId():06d}-{n:05d}.warc.zst"
            with store.open_output_stream(f"{name}.{task.taskAttemptId()}", compression=None) as out:
                out.write(pack(held))
            store.move(f"{name}.{task.taskAttemptId()}", name)

        for batch in batches:
            for row in batch.to_pylist():
                held.append(record(row, date))
                size += len(held[-1])
                if size >= archive_bytes:
                    save()
                    held, size, n = [], 0, n + 1
        if held:
            save()
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    ship_package(marked.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)  # also without pages, so that it can be read
    rows = marked.select("page_id", "url", "payload", "payload_digest", "refers_to")
    rows.sortWithinPartitions("page_id", "payload_digest").mapInArrow(run, "n bigint").agg(F.sum("n")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the archives in ``folder``, checking each payload against its digest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for found in unpack(archive.as_py()):
                    head, _, payload = found["block"].partition(b"\r\n\r\n")
                    digest = found["warc-payload-digest"].removeprefix("sha256:")
                    if found["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{found['warc-record-id']}: the payload does not match its digest")
                    ids = [found.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("warc-record-id", "warc-refers-to")]
                    ids = [int(i) if i not in ("", "None") else None for i in ids]
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    rows.append((ids[0], found["warc-target-uri"], found["warc-type"], ids[1], size, digest))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names)

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(run, RECORDS)


TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
