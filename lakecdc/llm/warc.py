"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into independently compressed frames. A footer lists every frame's sizes (the seekable format: a
skippable frame that plain decompressors ignore), and an index table maps each record id to its frame and to the
record's place inside the frame, so one record costs one range read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecdc.llm.stored import stored

#: Magic numbers of the seekable format: of the skippable frame that holds the table, and of the table's footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_FIELDS = "file string, frame_offset bigint, frame_bytes bigint, record_offset bigint, record_bytes bigint"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str, payload: bytes, *, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit (``refers_to`` given) names the payload's digest and length but does not repeat it."""
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:record:{record_id}>",
            "WARC-Date": date, "WARC-Target-URI": "".join(url.split()) or "urn:unknown",
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Payload-Length": str(len(payload))}
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
    if refers_to:
        head |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    else:
        body += payload
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record (no payload for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of the given (compressed, plain) sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return (struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + 9) + entries
            + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC))


def read_seek_table(file: str) -> list[tuple[int, int]]:
    """(compressed, plain) sizes of a bundle's frames, read from the end of the file."""
    system, path = fs.FileSystem.from_uri(file)
    with system.open_input_file(path) as source:
        size = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{file} has no seek table")
        return list(struct.iter_unpack("<II", source.read_at(8 * count, size - 9 - 8 * count)))


def write_bundles(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  min_revisit_bytes: int = 0, frame_bytes: int = 1 << 20, level: int = 3) -> DataFrame:
    """Write every row as one WARC record and return the index: (record_id, file, frame and record places).

    The payload is the text in UTF-8 (null: empty). Of records with equal payloads of at least ``min_revisit_bytes``,
    the one with the largest id is a response and the others are revisits that refer to it. Rows with a null id are
    responses under the id "null". Each task writes files under fresh names and only finished ones enter the index, so
    a task that runs again leaves an unused file at most.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        system, folder = fs.FileSystem.from_uri(path)
        system.create_dir(folder, recursive=True)
        name, compress = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=level).compress
        frames, places, waiting, held = [], [], [], 0
        out, position = None, 0

        def close_frame() -> None:
            nonlocal position, held
            plain = b"".join(record for _, record in waiting)
            packed = compress(plain)
            out.write(packed)
            at = 0
            for record_id, record in waiting:
                places.append((record_id, f"{path}/{name}", position, len(packed), at, len(record)))
                at += len(record)
            frames.append((len(packed), len(plain)))
            position, held = position + len(packed), 0
            waiting.clear()

        for batch in batches:
            out = out or system.open_output_stream(f"{folder}/{name}", compression=None)
            for row in zip(*[batch[c] for c in ("id", "url", "payload", "refers_to")], strict=True):
                record_id, url, payload, refers_to = (value.as_py() for value in row)
                record = warc_record("null" if record_id is None else str(record_id), url or "", (payload or "").encode(),
                                     refers_to=refers_to, date=date)
                waiting.append((record_id, record))
                held += len(record)
                if held >= frame_bytes:
                    close_frame()
        if out:
            if waiting:
                close_frame()
            out.write(seek_table(frames))
            out.close()
            for at in range(0, len(places), 10_000):
                columns = zip(*places[at:at + 10_000], strict=True)
                yield pa.record_batch([pa.array(next(columns), id_arrow), *map(pa.array, columns)],
                                      ["record_id", "file", "frame_offset", "frame_bytes", "record_offset", "record_bytes"])

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    id_type = source.schema["id"].dataType.simpleString()
    id_arrow = pa.int64() if id_type in ("bigint", "int") else pa.string()
    if id_arrow == pa.int64():
        source, id_type = source.withColumn("id", F.col("id").cast("bigint")), "bigint"
    plain = F.coalesce("payload", F.lit(""))
    digested = source.withColumn("digest", F.sha1(plain))
    copies = stored(digested.where(F.octet_length(plain) >= min_revisit_bytes).groupBy("digest")
                    .agg(F.max("id").alias("response_id"), F.count("id").alias("n")).where("n > 1").drop("n"), "equal-payloads")
    records = digested.join(copies, "digest", "left").withColumn(
        "refers_to", F.when(F.col("id") != F.col("response_id"), F.col("response_id").cast("string")))
    return stored(records.select("id", "url", "payload", "refers_to").mapInArrow(write, f"record_id {id_type}, {INDEX_FIELDS}"),
                  "archive-index")


def read_records(index: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists (all of it, or the rows of some ids) from their frames.

    Returns (record_id, record_type, refers_to, payload_bytes, payload_digest) and the payload (null for revisits). Size
    and digest of a response are taken from the payload itself, those of a revisit from its header.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompress, frame, plain, opened = zstandard.ZstdDecompressor().decompress, None, b"", {}
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if frame != (at := (place["file"], place["frame_offset"])):
                    if place["file"] not in opened:
                        for source in opened.values():
                            source.close()
                        system, path = fs.FileSystem.from_uri(place["file"])
                        opened = {place["file"]: system.open_input_file(path)}
                    frame, plain = at, decompress(opened[place["file"]].read_at(place["frame_bytes"], place["frame_offset"]))
                head, payload = parse_record(plain[place["record_offset"]:place["record_offset"] + place["record_bytes"]])
                response = head["WARC-Type"] == "response"
                refers_to = head.get("WARC-Refers-To", "")[len("<urn:record:"):-1]
                rows.append({
                    "record_id": place["record_id"], "record_type": head["WARC-Type"], "refers_to": refers_to or None,
                    "payload_bytes": len(payload) if response else int(head["WARC-Payload-Length"]),
                    "payload_digest": payload_digest(payload) if response else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "payload": payload if response and with_payload else None})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    id_type = index.schema["record_id"].dataType.simpleString()
    schema = pa.schema([("record_id", pa.int64() if id_type == "bigint" else pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(tasks, "file", "frame_offset").sortWithinPartitions("file", "frame_offset", "record_offset")
            .mapInArrow(read, f"record_id {id_type}, record_type string, refers_to string, payload_bytes bigint, "
                              "payload_digest string, payload binary"))
