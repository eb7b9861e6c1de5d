"""Web archive (WARC 1.1) files: a deterministic sharded writer, and a reader.

The same pages give the same files, byte for byte, however Spark deals them
out. Records are ordered by page id and cut into shards of neighbouring ids
that hold about equally many bytes. Each shard is written by one task, which
starts a new file whenever the compressed size passes a limit. A task writes
under a temporary name and renames a finished file, so a task that is lost or
runs twice leaves either nothing or the same file. The manifest, written last,
lists the files of a complete archive; the reader opens no others.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasegate.llm.tables import text_slices

FILE_BYTES = 64 << 20
SHARD_BYTES = 256 << 20
# Smaller equal payloads are stored again: a revisit record would not be shorter.
REVISIT_BYTES = 1000
CELLS = 100_000
DATE = "2024-01-01T00:00:00Z"
READ_BYTES = 1 << 20

MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _identifier(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(identifier: str) -> int | None:
    return int(identifier[10:-1] or 0) if identifier[10:-1] else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One response or, with ``refers_to``, revisit record with fresh digests."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _identifier(page_id),
        "WARC-Date": date,
        # JSON escapes keep a line break in an address from ending the header.
        "WARC-Target-URI": None if url is None else json.dumps(url, ensure_ascii=False)[1:-1],
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "WARC-Refers-To": None if refers_to is None else _identifier(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class _Roll:
    """The file a task is writing: one gzip member for each record."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str):
        self.store, self.folder, self.name = store, folder, name
        self.temporary = f"{folder}/_{name}.{uuid.uuid4().hex}"
        self.out = store.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.sha256 = 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(4, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.sha256.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def commit(self) -> dict:
        self.out.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        return {"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.sha256.hexdigest()}


def _writer(folder: str, file_bytes: int, date: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        done, roll, shard, number, revisit = [], None, None, 0, None
        for batch in text_slices(batches, "payload"):
            for row in batch.to_pylist():
                if row["decision"]:
                    revisit = (row["page_id"], row["digest"], row["refers_to"])
                    continue
                if roll and (row["shard"] != shard or roll.bytes >= file_bytes):
                    done.append(roll.commit())
                    roll = None
                number = 0 if row["shard"] != shard else number + (roll is None)
                shard = row["shard"]
                roll = roll or _Roll(store, path, f"{shard:06d}-{number:05d}.warc.gz")
                same = revisit is not None and revisit[:2] == (row["page_id"], row["digest"])
                roll.add(record(row["page_id"], row["url"], row["payload"], revisit[2] if same else None, date))
        if roll:
            done.append(roll.commit())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    return write


def _shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Rows with their ``shard``: runs of ids of about ``shard_bytes`` each.

    The ids' range is cut into at most ``CELLS`` equal cells, whose exact sizes
    decide the cuts, so they don't depend on how rows are dealt out.
    """
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // CELLS))
    cell = F.coalesce(F.floor((F.col("page_id") - (low or 0)) / width), F.lit(-1))
    sizes = pages.groupBy(cell.alias("cell")).agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("cell")) - F.col("bytes")
    cuts = sizes.select("cell", F.floor(before / shard_bytes).cast("int").alias("shard"))
    return pages.withColumn("cell", cell).join(F.broadcast(cuts), "cell").drop("cell")


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES, date: str = DATE) -> DataFrame:
    """Write ``pages (page_id, url, html)`` to ``folder`` and return the manifest.

    The payload is the html in UTF-8, empty for null. Among records with equal
    payloads of at least ``REVISIT_BYTES`` the largest page id is the response
    and the others are revisits of it. Rows that repeat a page each get a
    record, and those of the largest id are all responses. A null page_id sorts
    first and never stands for others. Other columns are ignored.
    """
    spark = pages.sparkSession
    pages = _shards(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), shard_bytes)
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    records = pages.select("shard", "page_id", F.sha1(payload).alias("digest"), "url", payload.alias("payload"))
    large = records.where(F.octet_length("payload") >= REVISIT_BYTES).select("shard", "page_id", "digest")
    originals = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A decision travels as a small row that sorts just before its page, so the
    # payloads are shuffled once.
    decisions = large.join(originals, "digest").where("page_id is null or page_id < refers_to").where("refers_to is not null").distinct()
    rows = records.select("*", F.lit(None).cast("long").alias("refers_to"), F.lit(False).alias("decision")).unionByName(
        decisions.select("*", F.lit(True).alias("decision")), allowMissingColumns=True
    )
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    (
        rows.repartition("shard")
        .sortWithinPartitions("shard", F.col("page_id").asc_nulls_first(), "digest", F.desc("decision"), "url")
        .mapInArrow(_writer(folder, file_bytes, date), MANIFEST)
        .write.parquet(f"{folder}/manifest")
    )
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse(stream, keep_payload: bool = True) -> Iterator[dict]:
    """Records of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        head, _, payload = block.partition(b"\r\n\r\n")
        length = next(int(x[15:]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        if fields["warc-type"] == "response" and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
        uri = fields.get("warc-target-uri")
        yield {
            "page_id": _page_id(fields["warc-record-id"]),
            "payload_bytes": length,
            "payload_digest": digest.hex(),
            "record_type": fields["warc-type"],
            "refers_to": _page_id(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
            "url": None if uri is None else json.loads(f'"{uri}"'),
            "payload": payload if keep_payload and fields["warc-type"] == "response" else None,
        }


def read_archive(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """Records of the files that the archive's manifest lists, digests checked.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for
    revisits too; ``payload`` is null for them and without ``keep_payload``.
    """
    import io

    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression="gzip") as raw, io.BufferedReader(raw, READ_BYTES) as stream:
                    for row in parse(stream, keep_payload):
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return manifest.select("file").repartition("file").mapInArrow(read, RECORDS)
