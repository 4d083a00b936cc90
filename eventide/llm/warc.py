"""Web archives in the WARC format, written and read in parallel.

Every record is a gzip member of its own. A reading task scans its byte range
for the start of a member, checks a candidate by decoding its header, and owns
the records whose member starts inside the range. What a range finds inside a
record of an earlier range, such as an archive stored as a page, is left out.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.hot_keys import join_groups
from eventide.llm.staging import written
from eventide.session import new_run_dir, table_path

MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
MAX_TASKS = 20_000
MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("path string, offset long, end long, record_type string, record_id string, uri string, refers_to string, "
          "payload_digest string, payload_bytes long, intact boolean, payload binary")


def open_filesystem(path: str):
    """The Arrow file system of a URI or absolute path, and the path on it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record with its HTTP response; a revisit has the response's header but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        # A line break in a URI would end the header field.
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (record_id, uri, payload, refers_to), one archive for each partition.

    Returns the archives' ``path`` and ``length``. A task that runs again writes another
    file; only those in the returned table count. Null payloads are written as empty,
    records that share an id stay separate, other columns do not matter, and an empty
    table gives archives without records.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, length = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        filesystem, local = open_filesystem(path)
        filesystem.create_dir(local.rpartition("/")[0])
        with filesystem.open_output_stream(local, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    record_id, uri, payload, refers_to = (x.as_py() for x in row)
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(record_bytes(record_id, uri, payload or b"", refers_to, date)) + packer.flush()
                    out.write(member)
                    length += len(member)
        yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})

    return written(records.select("record_id", "uri", "payload", "refers_to").mapInArrow(
        write, "path string, length long"), "archives")


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of all files in a folder of archives, without reading them."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def members(file, start: int, end: int) -> Iterator[tuple[int, int, bytes | None]]:
    """Offset, end and content of every gzip member that starts in a byte range and holds WARC records.

    Content is None where a member with a good start cannot be decoded to its end.
    """
    at, known = start, False
    while at < end:
        if not known:
            at = next_member(file, at, end)
            if at is None:
                return
        file.seek(at)
        unpacker, parts, read = zlib.decompressobj(wbits=31), [], 0
        try:
            while not unpacker.eof and (data := file.read(READ_BYTES)):
                read += len(data)
                parts.append(unpacker.decompress(data))
        except zlib.error:
            unpacker = None
        if unpacker is None or not unpacker.eof:
            yield at, at, None
            at, known = at + 1, False
            continue
        begin, at = at, at + read - len(unpacker.unused_data)
        yield begin, at, b"".join(parts)
        known = unpacker.unused_data.startswith(MAGIC)


def next_member(file, at: int, end: int) -> int | None:
    """Offset of the first member from ``at`` on, but before ``end``, that starts with a WARC header."""
    while at < end:
        file.seek(at)
        data = file.read(READ_BYTES + 4096)
        found = data.find(MAGIC)
        while 0 <= found < READ_BYTES and at + found < end:
            try:
                if zlib.decompressobj(wbits=31).decompress(data[found:found + 4096], 5) == b"WARC/":
                    return at + found
            except zlib.error:
                pass
            found = data.find(MAGIC, found + 1)
        at += READ_BYTES
    return None


def parse_records(content: bytes) -> Iterator[dict]:
    """The records in a decoded member."""
    at = 0
    while (head_end := content.find(b"\r\n\r\n", at)) >= 0:
        fields = dict(re.findall(r"(?m)^([\w-]+): *([^\r\n]*)", content[at:head_end].decode("utf-8", "replace")))
        fields = {k.lower(): v for k, v in fields.items()}
        block = content[head_end + 4:head_end + 4 + int(fields.get("content-length", 0))]
        at = head_end + 4 + len(block) + 4
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        size = re.search(rb"(?im)^content-length: *(\d+)", http)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None
        revisit = fields.get("warc-type") == "revisit"
        own = None if revisit else hashlib.sha1(payload).hexdigest()
        yield {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
               "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
               "payload_digest": digest or own, "payload_bytes": int(size[1]) if revisit and size else len(payload),
               "intact": revisit or digest in (None, own), "payload": None if revisit else payload}


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, payload: bool = True) -> DataFrame:
    """The records of ``archives`` (path, length), each archive read by many tasks; columns as in ``RECORD``.

    The rows are written once, so that members found inside another one can be told by
    their offsets. An empty table or an archive without records gives no rows.

    Digest and size are those of the full payload, also for revisits, which have no
    payload of their own. ``intact`` is false where a payload does not match its digest.
    A member that cannot be decoded gives a row of type ``damaged``. Without ``payload``
    that column stays null.
    """
    ranges = archives.select("path", "length", F.explode(
        F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}.get(kind, pa.string()))
                            for name, kind in (field.split() for field in RECORD.split(", "))])
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, local = open_filesystem(row["path"])
            rows, held = [], 0
            with filesystem.open_input_file(local) as file:
                last = min(row["start"] + range_bytes, row["length"])
                for offset, end, content in members(file, row["start"], last):
                    for record in parse_records(content) if content is not None else [{"record_type": "damaged"}]:
                        held += len(record.get("payload") or b"")
                        rows.append(record | {"path": row["path"], "offset": offset, "end": end} | ({} if payload else {"payload": None}))
                    if held > 16 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, min(MAX_TASKS, ranges.count()))
    found = written(ranges.repartition(tasks).mapInArrow(read, RECORD), "warc-records")
    earlier = Window.partitionBy("path").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    inner = found.select("path", "offset", (F.max("end").over(earlier) > F.col("offset")).alias("inner")).where("inner")
    return found.join(inner.drop("inner").distinct(), ["path", "offset"], "left_anti").select(found.columns)


def with_revisits(pages: DataFrame, page_id: Column, payload: Column) -> DataFrame:
    """``page``, ``payload`` (null as empty), ``original`` and the columns of ``pages`` as the struct ``row``.

    ``original`` is the largest id with the same payload of at least ``MIN_REVISIT_BYTES``, if it is another page's.
    Copies are found by digests and ids alone; payloads only move where the list of copies is too large to broadcast,
    and then by id. Rows that share id and payload are all originals or all copies, and a null id is never a copy.
    """
    rows = pages.select(F.struct("*").alias("row"), page_id.alias("page"),
                        F.coalesce(payload, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= MIN_REVISIT_BYTES, F.sha1("payload")))
    digests = written(rows.where("digest is not null").select("page", "digest"), "payload-digests")
    groups = digests.groupBy("digest").agg(F.max("page").alias("original"), F.count("*").alias("n"))
    repeated = written(groups.where("n > 1"), "repeated-payloads")
    copies = join_groups(digests, repeated, "digest", "n").where("page <> original").select("page", "digest", "original")
    return rows.join(written(copies.distinct(), "revisits"), ["page", "digest"], "left").select(
        "row", "page", "payload", "original")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, repeated payloads as revisits of the latest page, and index the archives by reading them."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    name = "urn:page:"
    records = with_revisits(pages, F.col("page_id"), F.col("html")).select(
        F.concat(F.lit(name), "page").alias("record_id"), F.col("row.url").alias("uri"), "payload",
        F.concat(F.lit(name), "original").alias("refers_to"))
    archives = write_archives(records, new_run_dir(spark, "warc"))
    number = {c: F.regexp_extract(c, r"(-?\d+)$", 1) for c in ("record_id", "refers_to")}
    return read_archives(archives, payload=False).select(
        number["record_id"].cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number["refers_to"].cast("long").alias("refers_to"), "uri", "intact", "path", "offset")
