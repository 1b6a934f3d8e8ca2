"""WARC archives: write records, normalise monolithic gzip files, read records by offset.

Crawlers often compress a whole archive as one gzip stream, which can only be read from the
start.  ``normalise`` inflates such a stream once, writes every record as a gzip member of
its own, and leaves an index of their offsets beside the new file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20
LEVEL = 1  # of compression: archives here are read soon after they are written
FILES = "archive string, records long"
RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT}
    else:
        block += payload
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is the version or status."""
    return {name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in data.decode().split("\r\n")[1:])}


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS``; raises if a payload does not have the digest it is filed under."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    refers_to = fields.get("warc-refers-to")
    if not refers_to and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    return (fields["warc-record-id"][1:-1], fields["warc-type"], fields.get("warc-target-uri"), refers_to and refers_to[1:-1],
            digest, int(headers(http)["content-length"]), None if refers_to else payload)


def inflated(source) -> Iterator[bytes]:
    """The content of a gzip file in blocks of bounded size, whether it has one member or many."""
    stream, data = zlib.decompressobj(31), source.read(BLOCK)
    while data:
        yield stream.decompress(data, 8 * BLOCK)
        data = stream.unconsumed_tail or stream.unused_data
        if stream.eof:
            stream = zlib.decompressobj(31)
        data = data or source.read(BLOCK)


def records_of(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, cut by their headers' lengths; holds one record and one block at most."""
    data = bytearray()
    at = 0
    for block in blocks:
        data += block
        while (end := data.find(b"\r\n\r\n", at)) >= 0:
            size = end + 8 + int(headers(bytes(data[at:end]))["content-length"]) - at
            if at + size > len(data):
                break
            yield bytes(data[at:at + size])
            at += size
        del data[:at]
        at = 0
    if data:
        raise ValueError("the archive ends within a record")


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records (record_id, url, payload, refers_to)`` as monolithic archives in ``folder``.

    Each task writes one file under a name never used before and returns it with its number of
    records.  A task that runs again writes another file, and only the returned ones count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, count, gzip = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("record_id", "url", "payload", "refers_to"))):
                    record_id, url, payload, refers_to = row
                    out.write(gzip.compress(record_bytes(record_id, url, payload or b"", refers_to, date)))
                    count += 1
            out.write(gzip.flush())
        yield pa.RecordBatch.from_pydict({"archive": [path], "records": [count]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return records.select("record_id", "url", "payload", "refers_to").mapInArrow(write, FILES)


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record, and an index of offsets beside it.

    The index has a line ``offset length record_id`` per record.  Returns the new files.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for archive, written in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            path, offset, lines = f"{root}/{uuid.uuid4().hex}.members.warc.gz", 0, []
            with store.open_input_stream(archive, compression=None) as source, \
                    store.open_output_stream(path, compression=None) as out:
                for record in records_of(inflated(source)):
                    gzip = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                    member = gzip.compress(record) + gzip.flush()
                    record_id = headers(record[:record.index(b"\r\n\r\n")])["warc-record-id"][1:-1]
                    lines.append(f"{offset} {len(member)} {record_id}\n")
                    out.write(member)
                    offset += len(member)
            if len(lines) != written:
                raise ValueError(f"{archive} has {len(lines)} records, {written} were written")
            with store.open_output_stream(f"{path}.index", compression=None) as out:
                out.write("".join(lines).encode())
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [len(lines)]})

    return archives.select("archive", "records").mapInArrow(rewrite, FILES)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of normalised archives, each found by its offset in the index."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]
        batch_of = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
            names=[field.split()[0] for field in RECORDS.split(", ")])
        for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
            with store.open_input_stream(f"{archive}.index", compression=None) as source:
                index = [line.split(" ", 2) for line in source.read().decode().splitlines()]
            rows, size = [], 0
            with store.open_input_file(archive) as source:
                for offset, length, _ in index:
                    rows.append(parse_record(zlib.decompress(source.read_at(int(length), int(offset)), 31)))
                    size += len(rows[-1][-1] or b"")
                    if size > 8 * BLOCK:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return archives.mapInArrow(read, RECORDS)


def with_revisits(pages: DataFrame, shared: DataFrame) -> DataFrame:
    """Records for ``pages (page_id, url, payload, digest)``: repeated payloads refer to one response.

    ``shared (digest, response_id)`` has a row per payload that several pages have.
    """
    revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    return pages.join(shared, "digest", "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), "url", "payload",
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("response_id"))).alias("refers_to"))


def shared_payloads(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``digest, response_id``: the largest ``page_id`` of each payload that occurs more than once."""
    return (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
