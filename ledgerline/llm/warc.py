"""Web archives in WARC format: a sharded writer that commits through a manifest, and a reader.

Records are sorted by a hash of their page id and cut into ranges of equal width, which hold equal
shares whatever the ids look like.  The number of ranges follows from the size of the pages, so the
same pages give the same files, however Spark deals them out.  A new file starts with every range
and when the compressed size is reached.  A file gets its final name, which holds a digest of its
contents, only once it is complete; a repeated task writes the same bytes under the same name.  Files count once they are in the manifest, which Spark commits as a whole,
so leftovers of lost tasks are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import scratch_location

#: Smaller payloads are always written in full.
LEAST_REVISIT_BYTES = 100
#: Bytes of html that one range holds on average; files can't grow beyond what a range gives.
RANGE_BYTES = 1 << 26
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records bigint, bytes bigint"
RECORDS = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder[5:]}")
    return fs.LocalFileSystem(), folder


class _Archive:
    """One file, written under a temporary name and renamed when complete."""

    def __init__(self, folder: str):
        self.store, self.folder = _store(folder)
        self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
        self.stream = self.store.open_output_stream(self.temporary)
        self.digest, self.bytes, self.records = hashlib.sha256(), 0, 0

    def add(self, record: bytes) -> None:
        member = gzip.compress(record, 6, mtime=0)
        self.stream.write(member)
        self.digest.update(member)
        self.bytes += len(member)
        self.records += 1

    def commit(self, first: str) -> dict:
        self.stream.close()
        name = f"pages-{first}-{self.digest.hexdigest()[:16]}.warc.gz"
        if self.store.get_file_info(f"{self.folder}/{name}").type == fs.FileType.NotFound:
            self.store.move(self.temporary, f"{self.folder}/{name}")
        else:
            self.store.delete_file(self.temporary)
        return {"file": name, "records": self.records, "bytes": self.bytes}


def _record(page_id: int | None, copy: int, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit without payload if ``refers_to`` is given."""
    name = lambda page, n: f"<urn:page:{'' if page is None else page}:{n}>"
    target = (url or f"urn:page:{page_id}").replace("\r", "%0D").replace("\n", "%0A")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", name(page_id, copy)), ("WARC-Date", date), ("WARC-Target-URI", target),
               ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is None:
        block += payload
    else:
        headers += [("WARC-Refers-To", name(refers_to, 0)), ("WARC-Profile", PROFILE)]
    headers += [("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
                ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _writer(folder: str, file_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, first, part, done = None, "", None, []
        page, originals, copies = object(), {}, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["range"] != part:
                    if archive is not None:
                        done.append(archive.commit(first))
                    archive, part, files = None, row["range"], 0
                if row["page_id"] != page:
                    page, originals, copies = row["page_id"], {}, 0
                if row["original"] is not None:
                    originals[row["digest"]] = row["original"]
                    continue
                payload = (row["html"] or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                if archive is None:
                    archive, first, files = _Archive(folder), f"{part:06}-{files:04}", files + 1
                archive.add(_record(page, copies, row["url"], payload, digest, originals.get(digest), date))
                copies += 1
                if len(payload) >= LEAST_REVISIT_BYTES and page is not None:
                    originals.setdefault(digest, page)
                if archive.bytes >= file_bytes:
                    done.append(archive.commit(first))
                    archive = None
        if archive is not None:
            done.append(archive.commit(first))
        if done:
            yield pa.RecordBatch.from_pylist(done)
    return run


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages to ``folder`` and return the manifest.

    Of equal payloads of 100 bytes or more the one with the smallest ``page_id`` is written as a
    response and the others as revisits of it; of repeated ids the first by url is the original.
    Pages without an id are never originals and share a range.  Null html is an empty payload.  ``folder`` must be
    new and shared by the cluster.
    """
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(html.cast("binary"), 256).alias("digest"),
                           F.octet_length(html).alias("bytes")).where(F.col("bytes") >= LEAST_REVISIT_BYTES)
    originals = (digests.groupBy(F.col("digest").alias("_digest"))
                 .agg(F.min("page_id").alias("original"), F.count("*").alias("_count"))
                 .where("_count > 1 and original is not null"))
    revisits = (digests.join(originals, F.col("digest") == F.col("_digest"))
                .where(~F.col("page_id").eqNullSafe(F.col("original")))
                .select("page_id", F.lit(None).cast("string").alias("url"),
                        F.lit(None).cast("string").alias("html"), "digest", "original").distinct())
    rows = pages.select("page_id", "url", "html", F.lit(None).cast("string").alias("digest"),
                        F.lit(None).cast("bigint").alias("original")).unionByName(revisits)
    ranges = (pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // min(RANGE_BYTES, file_bytes) + 1
    place = F.shiftrightunsigned(F.xxhash64("page_id"), 33)
    written = (rows.withColumn("range", F.shiftright(place * F.lit(ranges), 31)).repartition("range")
               .sortWithinPartitions("range", "page_id", F.col("original").isNull(), "url", "html")
               .mapInArrow(_writer(folder, file_bytes, date), MANIFEST))
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def _read_records(stream) -> Iterator[dict]:
    page = lambda name: int(p) if (p := name.split(":")[2]) else None
    while version := stream.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        fields = _fields(stream)
        block = stream.read(int(fields["Content-Length"]))
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        stream.read(4)
        head, _, payload = block.partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        revisit = fields["WARC-Type"] == "revisit"
        yield {"page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
               "payload": None if revisit else payload, "payload_bytes": length,
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
               "record_type": fields["WARC-Type"],
               "refers_to": page(fields["WARC-Refers-To"]) if revisit else None}


def read_archives(spark: SparkSession, folder: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """All records of the files in the manifest; every block is checked against its digest.

    Columns: ``page_id``, ``url``, ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``.
    """
    wanted = [c for c in RECORDS.split(", ") if columns is None or c.split()[0] in columns]
    names = [c.split()[0] for c in wanted]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in wanted])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_file(f"{path}/{name}") as raw, gzip.open(raw) as stream:
                    for record in _read_records(stream):
                        rows.append({n: record[n] for n in names})
                        held += len(record["payload"] or b"") if "payload" in names else 0
                        if len(rows) == 5000 or held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(run, ", ".join(wanted))


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and list what the archives hold."""
    folder = scratch_location(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder,
                         ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
