"""WARC archives compressed record by record with a Zstandard dictionary of their own.

A file starts with a skippable frame that holds the dictionary, built from the file's first records; then every record
is a frame by itself, so a reader can start at any record. A page whose payload is already archived becomes a revisit
record that refers to the first one.
"""

from __future__ import annotations

import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm import shared_files
from cinder.llm.common import materialise, read

#: Mark of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Records that the dictionary is built from, their total bytes at most, and the size of the dictionary.
SAMPLES, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 4_000_000, 32_768
#: Smaller payloads are archived in full each time.
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page: dict) -> bytes:
    """The WARC record of a page; a revisit holds the HTTP header alone."""
    block = HTTP + (page["payload"] if page["refers_to"] is None else b"")
    name = lambda n: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {n}')}>"
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit", "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{page['digest']}", "X-Page-ID": page["page_id"],
        "X-Payload-Length": page["payload_bytes"]}
    if page["refers_to"] is not None:
        fields |= {"WARC-Refers-To": name(page["refers_to"]), "X-Refers-To-Page": page["refers_to"],
                   "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """(header fields, payload) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def measured(data: bytes) -> dict:
    """What a record holds: length and digest of a response's payload as read, those in the header of a revisit.

    A response whose payload differs from its header is an error.
    """
    fields, payload = parse(data)
    told = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and told != (len(payload), hashlib.sha256(payload).hexdigest()):
        raise ValueError(f"the payload of page {fields['X-Page-ID']} differs from its header")
    refers = fields.get("X-Refers-To-Page")
    return {"page_id": int(fields["X-Page-ID"]), "payload_bytes": told[0], "payload_digest": told[1],
            "record_type": fields["WARC-Type"], "refers_to": None if refers is None else int(refers)}


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the records share; of very few or very short ones, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES].ljust(8, b"\0"),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(stream, records: Iterator[bytes]) -> int:
    """Write records to a stream; returns how many."""
    first, size = [], 0
    for data in records:
        first.append(data)
        size += len(data)
        if len(first) >= SAMPLES or size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(first)
    content = dictionary.as_bytes()
    stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor, n = zstandard.ZstdCompressor(level=3, dict_data=dictionary), 0
    for data in itertools.chain(first, records):
        stream.write(compressor.compress(data))
        n += 1
    return n


def read_archive(stream) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    mark, length = struct.unpack("<II", stream.read(8))
    if mark != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    content = stream.read(length)
    raw = content[:4] != struct.pack("<I", 0xEC30A437)
    kind = zstandard.DICT_TYPE_RAWCONTENT if raw else zstandard.DICT_TYPE_FULLDICT
    frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=kind))
    rest = b""
    while rest or (rest := stream.read(8192)):
        frame, parts = frames.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            if not (rest := stream.read(8192)):
                raise ValueError("the archive ends within a record")
        rest = frame.unused_data
        yield b"".join(parts)


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, payload_bytes, digest, refers_to): which earlier page has the same payload, if any.

    The first page by id stands for its copies. NULL pages have an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("digest"))
    first = (hashed.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return hashed.join(first, "digest", "left").select(
        "page_id", "url", "payload", "payload_bytes", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record per page to new archives, one per task; returns (file_no, path, n_records)."""
    folder = shared_files.new_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page) for batch in batches for i in range(0, batch.num_rows, 100)
                   for page in batch.slice(i, 100).to_pylist())
        if (one := next(records, None)) is not None:
            path, stream = shared_files.create(folder, ".warc.zst")
            with stream:
                n = write_archive(stream, itertools.chain([one], records))
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    return materialise(with_revisits(pages).mapInArrow(write, "path STRING, n_records BIGINT")).select(
        F.monotonically_increasing_id().alias("file_no"), "path", "n_records")


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record in the archives."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with shared_files.open_file(path) as stream:
                    rows = [measured(data) for data in read_archive(stream)]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(parts, "path").select("path").mapInArrow(
        records, "page_id BIGINT, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    return read_archives(write_archives(read(spark, tables_dir, "pages")))
