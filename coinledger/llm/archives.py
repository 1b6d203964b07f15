"""Web archives of pages and a two-level index of their captures.

Pages become WARC records, one gzip member each.  Records with equal payloads
are stored once: the one with the largest page id is the response, the others
revisit it.  The capture index has two levels: sorted keys (the host reversed,
then the path) in compressed blocks, and a sparse directory with the first and
last key of each block.  A lookup searches the directory, opens the blocks found,
searches them, and reads the records' ranges of their archives.
"""

from __future__ import annotations

import bisect
import gzip
import json
import re
import zlib
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm.tables import read
from coinledger.session import new_run_dir

LEAST_SHARED_BYTES = 1000
CAPTURE = ("url_key string, page_id long, record_type string, refers_to long, file string, "
           "start long, length long, refers_key string, digest string")
CAPTURE_TYPES = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(),
                 pa.string(), pa.string()]
# An empty gzip member.  Spark's text writer puts it after every record, where
# readers of gzip skip it, so archives can be written to any store Spark knows.
EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")


def encoded(url: str | None) -> str | None:
    """A url as records state it."""
    return quote(url, safe=":/?#[]@!$&()*+,;=%~'") if url else None


def url_key(url: str | None) -> str:
    """Sort key of a url: reversed host, then path and query; ``-`` without a url."""
    if not url:
        return "-"
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return ")" + url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, refers_url: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append(f"WARC-Target-URI: {encoded(url)}")
    if refers_to is not None and refers_url:
        head.append(f"WARC-Refers-To-Target-URI: {encoded(refers_url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, the HTTP content length and the payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def page_number(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def write_archives(pages: DataFrame, folder: str, records_per_file: int = 5000) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) under ``folder``.

    Null html is an empty payload.  Payloads under ``LEAST_SHARED_BYTES`` are
    always stored.  Rows that repeat the largest page id of a payload are all
    responses; rows without a page id never are referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    # Only payloads that occur with several ids; counted before anything is joined.
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.max_by("url", "page_id").alias("stored_url"), F.min("page_id").alias("least"),
                   F.count(F.lit(1)).alias("n"), F.count("page_id").alias("known"))
              .where("least < stored OR (known > 0 AND known < n)").select("digest", "stored", "stored_url"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [gzip.compress(warc_record(*(v.as_py() for v in row)), 6, mtime=0)
                    for row in zip(*batch.columns, strict=True)]
            yield pa.record_batch([pa.array(made, pa.binary())], ["record"])

    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("stored")), F.col("stored"))
    (rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("to"), "stored_url")
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", EMPTY_MEMBER).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and content of the gzip members of an archive that are not empty."""
    view, start = memoryview(content), 0
    while start < len(view):
        member, parts, at = zlib.decompressobj(wbits=31), [], start
        while not member.eof:
            if at >= len(view):
                raise EOFError(f"archive ends inside the record at byte {start}")
            parts.append(member.decompress(view[at:at + 65536]))
            at = min(at + 65536, len(view))
        end = at - len(member.unused_data)
        if record := b"".join(parts):
            yield start, end - start, record
        start = end


def capture_batch(rows: list) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(CAPTURE_TYPES)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, CAPTURE_TYPES, strict=True)],
                           [c.split()[0] for c in CAPTURE.split(", ")])


def index_archives(spark: SparkSession, archives: str, folder: str, lines_per_block: int = 3000) -> None:
    """Build the capture index of all archives in a folder.

    ``folder/blocks`` holds compressed blocks of captures in key order, each
    with the first and last key of its own, which is the sparse directory.
    """
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for start, length, record in members(content.as_py()):
                    fields = parse_record(record)[0]
                    rows.append((url_key(fields.get("WARC-Target-URI")),
                                 page_number(fields["WARC-Record-ID"]), fields["WARC-Type"],
                                 page_number(fields.get("WARC-Refers-To")), path.as_py(), start, length,
                                 url_key(fields.get("WARC-Refers-To-Target-URI")), fields["WARC-Payload-Digest"]))
                yield capture_batch(rows)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list] = []

        def block(lines: list[list]) -> pa.RecordBatch:
            packed = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
            return pa.record_batch([pa.array([lines[0][0]]), pa.array([lines[-1][0]]),
                                    pa.array([packed], pa.binary())], ["first_key", "last_key", "lines"])

        for batch in batches:
            waiting += [[v.as_py() for v in row] for row in zip(*batch.columns, strict=True)]
            while len(waiting) >= lines_per_block:
                yield block(waiting[:lines_per_block])
                del waiting[:lines_per_block]
        if waiting:
            yield block(waiting)

    found = spark.read.format("binaryFile").load(archives).select("path", "content") \
        .mapInArrow(captures, CAPTURE)
    order = ["url_key", "page_id", "file", "start"]
    (found.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(blocks, "first_key string, last_key string, lines binary")
     .withColumn("block", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/blocks"))


def url_keys(urls: DataFrame) -> DataFrame:
    """The distinct ``url_key`` of a column ``url``."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([url_key(encoded(u.as_py())) for u in batch.column(0)], pa.string())],
                                  ["url_key"])

    return urls.select("url").distinct().mapInArrow(keys, "url_key string").distinct()


def look_up(spark: SparkSession, index: str, keys: DataFrame) -> DataFrame:
    """Index lines of all captures with one of the distinct ``keys`` (``url_key``), by binary search.

    Every task searches the sparse directory, which has one entry a block, for its
    keys.  Each block found is opened once and searched for the keys that led to it.
    """
    blocks = spark.read.parquet(f"{index}/blocks")
    directory = blocks.select("block", "first_key", "last_key").orderBy("block").toArrow()
    numbers, firsts, lasts = (c.to_pylist() for c in directory.columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(numbers[at], key) for key in batch.column(0).to_pylist()
                     for at in range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key))]
            yield pa.record_batch([pa.array([n for n, _ in found], pa.int64()),
                                   pa.array([k for _, k in found], pa.string())], ["block", "url_key"])

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, wanted in zip(*batch.columns, strict=True):
                lines = [json.loads(x) for x in zlib.decompress(packed.as_py()).decode().split("\n")]
                held = [x[0] for x in lines]
                yield capture_batch([x for key in wanted.as_py() for x in
                                     lines[bisect.bisect_left(held, key):bisect.bisect_right(held, key)]])

    wanted = keys.mapInArrow(search, "block long, url_key string").groupBy("block").agg(
        F.collect_list("url_key").alias("wanted"))
    return blocks.select("block", "lines").join(wanted, "block").select("lines", "wanted") \
        .mapInArrow(captures, CAPTURE)


def find_captures(spark: SparkSession, index: str, urls: DataFrame) -> DataFrame:
    """All captures of the column ``url``: ``url_key, page_id, record_type, payload``.

    A revisit has the payload of the response that it refers to.
    """
    found = look_up(spark, index, url_keys(urls))
    revisits = found.where("record_type = 'revisit'")
    place = ["file", "start", "length"]
    stored = look_up(spark, index, revisits.select(F.col("refers_key").alias("url_key")).distinct()) \
        .where("record_type = 'response'").select(
            F.col("url_key").alias("refers_key"), F.col("page_id").alias("refers_to"), "digest", *place) \
        .dropDuplicates(["refers_key", "refers_to", "digest"])
    known = ["url_key", "page_id", "record_type"]

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                path, start, length = (c[row].as_py() for c in batch.columns[3:])
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as archive:
                    archive.seek(start)
                    payload = parse_record(gzip.decompress(archive.read(length)))[2]
                yield pa.record_batch([*[c.slice(row, 1) for c in batch.columns[:3]], pa.array([payload], pa.binary())],
                                      [*known, "payload"])

    return (found.where("record_type = 'response'").select(*known, *place)
            .unionByName(revisits.drop(*place).join(stored, ["refers_key", "refers_to", "digest"])
                         .select(*known, *place))
            .mapInArrow(payloads, "url_key string, page_id long, record_type string, payload binary"))


def read_captures(found: DataFrame) -> DataFrame:
    """Captures of an index (``file, start, length``), read back from their ranges of the archives.

    One row per record: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``.  Size and digest of a response are taken from the payload as
    read; a revisit has no payload and takes them from its header.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, archive = None, None
        for batch in batches:
            rows = []
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != opened:
                    store, name = pyarrow.fs.FileSystem.from_uri(path)
                    opened, archive = path, store.open_input_file(name)
                archive.seek(start)
                fields, size, payload = parse_record(gzip.decompress(archive.read(length)))
                stored = fields["WARC-Type"] == "response"
                digest = sha1(payload).hexdigest() if stored else fields["WARC-Payload-Digest"][5:]
                rows.append((page_number(fields["WARC-Record-ID"]), len(payload) if stored else size,
                             digest, fields["WARC-Type"], page_number(fields.get("WARC-Refers-To"))))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # Neighbouring records of a file are read by one task, in order.
    return (found.select("file", "start", "length")
            .repartitionByRange("file", "start").sortWithinPartitions("file", "start")
            .mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, index the archives, look up all pages' urls and read their records back."""
    run, pages = new_run_dir(spark, "archives"), read(spark, folder, "pages")
    write_archives(pages, f"{run}/warc")
    index_archives(spark, f"{run}/warc", f"{run}/index")
    return read_captures(look_up(spark, f"{run}/index", url_keys(pages)))
