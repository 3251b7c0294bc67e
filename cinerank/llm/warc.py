"""Writing pages as WARC archives, deterministically and in parallel, and reading them back.

Records are sorted by id and cut into shards at exact byte counts, so the same pages give the same
files on any cluster. Each shard is one task, which rolls to a new file by compressed size. Files are
written under temporary names that no other attempt uses; only those of finished tasks are listed,
renamed and put in the manifest, and readers go by the manifest alone.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.llm.sharding import assign_shards
from cinerank.llm.storage import make_folder, move, open_store, spread_files

LEAST_REVISIT_BYTES = 100
_RECORD_URI = "urn:x-page:"
_BATCH_BYTES = 8 << 20


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           is_revisit: bool, date: str) -> bytes:
    """One WARC record, compressed as a gzip member of its own.

    The HTTP header is made anew from the payload. A revisit holds that header alone and names the
    record with the payload. Characters that would break a header line are percent-encoded.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: <{_RECORD_URI}{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if is_revisit:
        lines += [f"WARC-Refers-To: <{_RECORD_URI}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        yield headers, block


def _page_of(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix(_RECORD_URI)
    return None if number == "None" else int(number)


def write_warc(pages: DataFrame, folder: str, shards: int = 64, max_file_bytes: int = 64 << 20,
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) to ``folder``; returns the manifest.

    Of pages with equal payloads of at least 100 bytes the one with the smallest id is written as a
    response, the others as revisits of it (rows that repeat that id as responses, too). A null html is an empty payload. ``date`` is the
    records' date, since pages carry none. ``folder`` must be new or empty, in shared storage.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = written(pages.filter(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
                     .agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first")).filter("n > 1")
                     .select(F.col("digest").alias("shared"), "first"), "warc")
    placed = assign_shards(pages, shards, F.octet_length("html") + 500, "page_id")
    typed = (placed.join(shared, F.col("digest") == F.col("shared"), "left")
             .withColumn("revisit", F.col("shared").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))).drop("shared"))
    make_folder(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        out, shard, number, done = None, None, 0, []

        def close() -> None:
            if out:
                out.close()
                done[-1] |= {"records": records, "bytes": size}

        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None or row.shard != shard or size >= max_file_bytes:
                    close()
                    number = number + 1 if row.shard == shard else 0
                    shard, size, records = row.shard, 0, 0
                    name = f"pages-{shard:05d}-{number:05d}.warc.gz"
                    done.append({"file": name, "temporary": f"{name}.{uuid.uuid4().hex}.tmp"})
                    out = store.open_output_stream(f"{root}/{done[-1]['temporary']}")
                page, first = (None if pd.isna(i) else int(i) for i in (row.page_id, row.first))
                data = record(page, row.url, row.html.encode(), row.digest, first, row.revisit, date)
                out.write(data)
                size, records = size + len(data), records + 1
        close()
        yield pd.DataFrame(done, columns=["file", "temporary", "records", "bytes"])

    def commit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                move(folder, row.temporary, row.file)
            yield batch[["file", "records", "bytes"]]

    finished = written(typed.repartitionById(shards, F.col("shard")).sortWithinPartitions("__key", "__tie")
                       .select("shard", "page_id", "url", "html", "digest", "first", "revisit")
                       .mapInPandas(write, "file string, temporary string, records long, bytes long"), "warc")
    finished.mapInPandas(commit, "file string, records long, bytes long").write.parquet(f"{folder}/_manifest")
    return pages.sparkSession.read.parquet(f"{folder}/_manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``'s manifest.

    ``payload`` is null for revisits; a payload that does not match its digest is an error.
    """
    manifest = spark.read.parquet(f"{folder}/_manifest")
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        rows, held = [], 0
        for batch in batches:
            for name in batch["file"]:
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in read_records(stream):
                        revisit = headers["warc-type"] == "revisit"
                        payload = None if revisit else block.partition(b"\r\n\r\n")[2]
                        digest = headers["warc-payload-digest"].removeprefix("sha256:")
                        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {headers['warc-record-id']} in {name} is damaged")
                        rows.append((_page_of(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"],
                                     _page_of(headers["warc-refers-to"]) if revisit else None, digest, payload))
                        held += len(block)
                        if held > _BATCH_BYTES or len(rows) >= 10_000:
                            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return spread_files(manifest.select("file")).mapInPandas(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary")
