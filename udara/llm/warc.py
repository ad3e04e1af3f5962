"""Web archives: pages written as WARC records, one global index of captures, and reading back.

Each task writes its records to archives of its own and leaves an index run
sorted by URL key and time. The runs are merged by range of keys, each range
by a loser tree, into one order over all captures. Files go where pyarrow can
write from every executor: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes after which an archive is closed and the next one begun.
ARCHIVE_BYTES = 64 << 20
#: Captures merged in one task.
MERGED_TOGETHER = 200_000
INDEX = "url_key string, captured timestamp, page_id bigint, archive string, position bigint, size bigint"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: str) -> str:
    """A URL as sort key: host names from the top level down, then path and query, without scheme, www and fragment."""
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page_id: int, url: str, captured: dt.datetime, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member: the whole response, or a revisit that names the response with the same payload."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Target-URI": "".join(c for c in url if c.isprintable()), "WARC-Date": f"{captured:%Y-%m-%dT%H:%M:%SZ}",
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": str(len(block))}
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _page(field: str | None) -> int | None:
    return int(field.strip("<>").rpartition(":")[2]) if field else None


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with ``refers_to``: of equal payloads of at least ``least_bytes``, all refer to the one of the largest id.

    Columns other than ``page_id``, ``url``, ``captured`` and ``html`` are left out.
    """
    pages = pages.select("page_id", "url", "captured", "html")
    pages = pages.withColumn("payload", F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    pages = pages.withColumn("payload_key", F.sha1("payload"))
    repeated = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("payload_key")
                .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return (pages.join(repeated, "payload_key", "left")
            .withColumn("refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept"))))


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> str:
    """Write a record for each page below ``folder``; returns the folder of the index runs.

    ``pages`` has ``page_id``, ``url``, ``captured`` and ``html``; a null html
    is an empty payload and a null url an empty one. Files of a task that was
    repeated stay unused: only the run that Spark commits names its archives.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        lines, archive, name = [], None, ""
        for batch in batches:
            for page in batch.to_pylist():
                if archive is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    archive = store.open_output_stream(f"{path}/{name}", compression=None)
                member = record(page["page_id"], page["url"] or "", page["captured"], page["payload"], page["refers_to"])
                lines.append((url_key(page["url"] or ""), page["captured"], page["page_id"], name, archive.tell(), len(member)))
                archive.write(member)
                if archive.tell() >= ARCHIVE_BYTES:
                    archive.close()
                    yield _index(sorted(lines))
                    lines, archive = [], None
        if archive is not None:
            archive.close()
            yield _index(sorted(lines))

    columns = ["page_id", "url", F.coalesce("captured", F.timestamp_seconds(F.lit(0))).alias("captured"), "payload", "refers_to"]
    with_references(pages, least_bytes).select(*columns).mapInArrow(run, INDEX).write.parquet(f"{folder}/runs")
    return f"{folder}/runs"


def _index(lines: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in INDEX.split(", ")]
    columns = zip(*lines) if lines else [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so a new head replays one path."""
    feeds, count = [iter(r) for r in runs], len(runs)
    if not count:
        return
    heads = [(False, row) if (row := next(f, None)) is not None else (True,) for f in feeds]
    losers: list[int | None] = [None] * count

    def play(run: int) -> None:
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other is None:
                losers[node] = run
                return
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        losers[0] = run

    for run in range(count):
        play(run)
    while len(heads[losers[0]]) > 1:
        best = losers[0]
        yield heads[best][1]
        row = next(feeds[best], None)
        heads[best] = (False, row) if row is not None else (True,)
        play(best)


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures (see ``INDEX``) in one order by URL key, time and page: partitions and the rows in them are sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(row[3], []).append(row)
        lines = []
        for row in merged(list(parts.values())):
            lines.append(row)
            if len(lines) == 10_000:
                yield _index(lines)
                lines = []
        yield _index(lines)

    order = ["url_key", "captured", "page_id"]
    ranges = -(-runs.count() // MERGED_TOGETHER)
    return (runs.repartitionByRange(max(1, ranges), *order).sortWithinPartitions("archive", *order, "position")
            .mapInArrow(run, INDEX))


def read(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest are those of the payload as read, which is empty for a
    revisit; ``resolved`` takes them from the response that it refers to.
    """
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        archive, name = None, None
        for batch in batches:
            found = []
            for file, position, size in zip(*(batch[c].to_pylist() for c in ("archive", "position", "size"))):
                if file != name:
                    archive, name = store.open_input_file(f"{path}/{file}"), file
                fields, payload = parse(archive.read_at(size, position))
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                found.append((_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], len(payload), digest,
                              fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))))
            if found:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), (
                    pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    names=[field.split()[0] for field in schema.split(", ")])

    return (index.select("archive", "position", "size").repartition("archive").sortWithinPartitions("archive", "position")
            .mapInArrow(run, schema))


def resolved(records: DataFrame) -> DataFrame:
    """Records with size and digest of a revisit taken from the response that it refers to."""
    responses = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.first("payload_bytes").alias("bytes"), F.first("payload_digest").alias("digest"))
    revisits = records.where("record_type = 'revisit'").join(responses, "refers_to", "left")
    revisits = revisits.withColumn("payload_bytes", F.col("bytes")).withColumn("payload_digest", F.col("digest"))
    return records.where("record_type = 'response'").unionByName(revisits.drop("bytes", "digest"))
