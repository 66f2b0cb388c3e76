"""Web archives: WARC records, compressed one by one with a shared Zstandard dictionary.

An archive is a folder of files, each written by one task through Spark's own
text writer, so it can lie in any store and a lost task is simply written anew.
A file starts with a skippable frame that holds the dictionary, then has one
frame per record.  The writer's line separator is an empty skippable frame,
which every Zstandard decoder ignores, so the files are plain ``.warc.zst``
content; at the same time it lets Spark split large files when reading.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.tables import read_table
from tagpulse.sources.checkpoints import checkpoint_dir

SEPARATOR = "P*M\x18\0\0\0\0"  # an empty skippable frame
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"  # the skippable frame for dictionaries
DICTIONARY_SIZE = 64 * 1024
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 16 * 1024  # of a page's start, for the dictionary
REVISIT_BYTES = 1000
BATCH_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c > " ")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def pack(packer: zstandard.ZstdCompressor, data: bytes) -> bytes:
    """A record as one frame, or as several if the separator would show up in its compressed bytes."""
    frame = packer.compress(data)
    mark = SEPARATOR.encode()
    if mark not in frame:
        return frame
    cut = data.find(mark) + 4 if mark in data else len(data) // 2
    return pack(packer, data[:cut]) + pack(packer, data[cut:])


def parse(data: bytes) -> dict:
    """The parts of a record made by :func:`record`; checks its lengths and its payload's digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if rest[len(block) :] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut off")
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
    size, digest = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} has another payload than it states")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def train_dictionary(pages: DataFrame, size: int = DICTIONARY_SIZE, sample: int = SAMPLE_PAGES) -> bytes:
    """A dictionary from the records of up to ``sample`` hash-random pages; empty if they are too few to learn from."""
    rank = F.xxhash64("page_id", "url")
    last = pages.select(rank.alias("rank")).orderBy("rank").limit(sample).agg(F.max("rank")).first()[0]
    if last is None:
        return b""
    start = F.substring("payload", 1, SAMPLE_BYTES)
    rows = pages.where(rank <= last).limit(sample).select("page_id", "url", start.alias("payload"), "digest", "size").collect()
    records = [record(r.page_id, r.url, bytes(r.payload), r.digest, r["size"], None, "2000-01-01T00:00:00Z") for r in rows]
    try:
        words = zstandard.train_dictionary(size, [r.replace(SEPARATOR.encode(), b"") for r in records]).as_bytes()
    except zstandard.ZstdError:
        return b""
    return b"" if SEPARATOR.encode() in words else words


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new folder ``path``.

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with the
    largest ``page_id`` keeps the payload and the others refer to it.  A null
    ``html`` is an empty payload.  Rows that repeat a ``page_id`` get a record
    each.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")
    )
    keepers = (
        sized.where(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.min("page_id").alias("other"))
        .where(F.col("keeper") != F.col("other"))
        .select("digest", "keeper")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    linked = sized.join(keepers, "digest", "left").select("page_id", "url", "payload", "digest", "size", refers_to.alias("refers_to"))
    shared = pages.sparkSession.sparkContext.broadcast(train_dictionary(sized))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        frames = [DICTIONARY_MAGIC + struct.pack("<I", len(words)) + words]
        for batch in batches:
            for at in range(batch.num_rows):
                row = {k: batch.column(k)[at].as_py() for k in batch.schema.names}
                frames.append(pack(packer, record(*(row[k] for k in ("page_id", "url", "payload", "digest", "size", "refers_to")), date)))
                if len(frames) >= 1000 or len(frames[-1]) > BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                    frames = []
        if frames:
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    frames = linked.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", SEPARATOR).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive that :func:`write_archive` made, with their payloads (empty for revisits)."""
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = frames.where(is_dictionary).first()  # one dictionary serves the whole archive
    shared = spark.sparkContext.broadcast(bytes(first.frame)[8:] if first else b"")
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    layout = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        for batch in batches:
            rows, size = [], 0
            for frame in batch.column("frame"):
                rows.append(parse(unpacker.stream_reader(frame.as_py(), read_across_frames=True).read()))
                size += len(rows[-1]["payload"])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, layout)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, layout)

    return frames.where(~is_dictionary).mapInArrow(unpack, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page in the session's shared folder and list the records read back."""
    path = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4()}"
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
