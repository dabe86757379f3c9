"""Web pages in WARC archives with a two-level capture index.

Archives hold one gzip member for each record, so a record can be read by its
place alone. The index lists the captures by URL key (the host reversed, so
that a site's pages are neighbours) in compressed blocks; a sparse directory
has the first key of each block. A lookup searches the directory, reads one
block and then reads just the record.

Files are written and read through Arrow's file systems, below a folder that
all executors share.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.storage import written
from ordertally.session import new_work_dir

#: Payloads below this size are always stored in full.
REVISIT_BYTES = 100
#: Captures in a compressed block of the index.
BLOCK_LINES = 1_000
#: An archive file is closed when it has this many bytes.
FILE_BYTES = 1 << 30
DATE = "2026-01-01T00:00:00Z"
GZIP = 16 + zlib.MAX_WBITS

#: Records are read in stretches of at least this many bytes, since neighbours are usually wanted too.
READ_BYTES = 1 << 20

CAPTURES = "url_key string, page_id long, file string, start long, length long"
INDEX_FILES = "first_key string, first_page long, file string, start long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """The sort key of a URL: its host reversed and without ``www``, then the rest in lower case.

    ``https://www.Example.com:443/a?b`` gives ``com,example)/a?b``. A null URL
    gives the empty key.
    """
    match = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)", url or "", re.IGNORECASE)
    if not match:
        return (url or "").strip().lower()
    host = re.sub(r":\d*$", "", match[1].lower())
    host = re.sub(r"^www\d*\.", "", host)
    return ",".join(reversed(host.split("."))) + ")" + (match[2].lower() or "/")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit names the record that has the payload and has none itself."""
    kind = "response" if refers_to is None else "revisit"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        payload = b""
    headers |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def parse_record(member: bytes) -> dict:
    """A record's headers, by lower-case name, and its payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
    return headers | {"payload": rest[: int(headers["content-length"])]}


def _member(data: bytes, level: int = 3) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def _folder(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    fs, root = FileSystem.from_uri(re.sub("^file:/+", "/", uri))
    fs.create_dir(root, recursive=True)
    return fs, root


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields]
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _place(key: str, page_id: int | None) -> tuple[str, int]:
    """Captures are sorted by this; a page without an id comes first, as in Spark."""
    return key, -(1 << 63) if page_id is None else page_id


def _page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html)`` into archives in ``folder``.

    Returns the captures: ``url_key, page_id, file, start, length``. The
    payload is the html in UTF-8, nothing if it is null. Of equal payloads of
    at least ``REVISIT_BYTES``, the one with the smallest ``page_id`` is stored
    and the others are revisit records that name it; rows without a
    ``page_id`` are stored in full. A task that runs again writes new files, and
    only those of the attempt that succeeded are in the result.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digest = F.sha2(html.cast("binary"), 256)
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string").alias("url"), html.alias("html"), digest.alias("digest")
    )
    large = pages.select(F.col("page_id").cast("long"), digest.alias("digest"), F.octet_length(html).alias("n")).where(
        (F.col("n") >= REVISIT_BYTES) & F.col("page_id").isNotNull()
    )
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    first = first.where("refers_to < last").select("digest", "refers_to")
    revisits = large.join(first, "digest").where("refers_to < page_id").select("page_id", "digest", "refers_to").distinct()
    joined = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _folder(folder)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                captures = []
                for page_id, url, text, own_digest, refers_to in zip(*batch.columns, strict=True):
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = fs.open_output_stream(f"{root}/{name}", compression=None)
                    page_id, url = page_id.as_py(), url.as_py()
                    member = _member(_record(page_id, url, text.as_py().encode(), own_digest.as_py(), refers_to.as_py()))
                    out.write(member)
                    captures.append((url_key(url), page_id, name, at, len(member)))
                    at += len(member)
                yield _batch(captures, CAPTURES)
        finally:
            if out is not None:
                out.close()

    return written(joined.mapInArrow(write, CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures, sorted by key and page, as an index in ``folder``; returns its files.

    The sort is by range, so each task writes one file of consecutive captures:
    compressed blocks of ``BLOCK_LINES``, and after them the sparse directory
    with the first key and page of each block and its place. The result has the
    first key and page of each file and the place of its directory.
    """
    order = [F.col("url_key"), F.col("page_id")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _folder(folder)
        blocks, name, at = [], f"index-{uuid.uuid4().hex}.gz", 0
        rows = _rows(batches)
        block = list(islice(rows, BLOCK_LINES))
        if not block:
            return
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            while block:
                member = _member("".join(json.dumps(row) + "\n" for row in block).encode())
                out.write(member)
                blocks.append((block[0][0], block[0][1], at, len(member)))
                at += len(member)
                block = list(islice(rows, BLOCK_LINES))
            directory = _member(json.dumps(blocks).encode())
            out.write(directory)
        yield _batch([(blocks[0][0], blocks[0][1], name, at, len(directory))], INDEX_FILES)

    by_key = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(by_key.mapInArrow(write, INDEX_FILES), "index-files")


class Index:
    """Looks captures up in the index. It keeps one directory and one block, which suits sorted requests."""

    def __init__(self, files: list[tuple], folder: str):
        self.files = sorted(files, key=lambda f: _place(f[0], f[1]))
        self.first = [_place(f[0], f[1]) for f in self.files]
        self.fs, self.root = _folder(folder)
        self.file = self.block = -1
        self.first_of_block: list[tuple] = []

    def find(self, key: str, page_id: int | None) -> list[tuple[str, int, int]]:
        """File, start and length of each capture of the page under the key."""
        wanted, found = _place(key, page_id), []
        file = max(0, bisect_right(self.first, wanted) - 1)
        # Equal captures can begin in the block or file before the last one that may hold them.
        while file > 0 and self.first[file] == wanted:
            file -= 1
        while file < len(self.files) and (self.first[file] <= wanted):
            self._open(file)
            block = max(0, bisect_right(self.first_of_block, wanted) - 1)
            while block > 0 and self.first_of_block[block] == wanted:
                block -= 1
            while block < len(self.blocks) and self.first_of_block[block] <= wanted:
                self._read(block)
                found += self.captures.get(wanted, [])
                block += 1
            file += 1
        return found

    def _open(self, file: int) -> None:
        if file != self.file:
            _, _, name, start, length = self.files[file]
            self.source = self.fs.open_input_file(f"{self.root}/{name}")
            self.blocks = json.loads(gzip.decompress(self.source.read_at(length, start)))
            self.first_of_block = [_place(key, page) for key, page, _, _ in self.blocks]
            self.file, self.block = file, -1

    def _read(self, block: int) -> None:
        if block != self.block:
            _, _, start, length = self.blocks[block]
            self.captures: dict[tuple, list[tuple]] = {}
            for line in gzip.decompress(self.source.read_at(length, start)).splitlines():
                key, page, *place = json.loads(line)
                self.captures.setdefault(_place(key, page), []).append(tuple(place))
            self.block = block


def find_captures(wanted: DataFrame, index_files: DataFrame, folder: str) -> DataFrame:
    """Look up ``wanted (page_id, url)``: the captures, as ``write_archives`` returns them.

    Repeated requests count once; a page that was not captured gives no row.
    The list of index files, one for each task that wrote the index, goes to
    all tasks. Requests are sorted like the index, so that a task reads few
    directories and each block once.
    """
    files = [tuple(row) for row in index_files.collect()]
    key = F.udf(url_key, "string", useArrow=True)
    requests = wanted.select(key(F.col("url").cast("string")).alias("url_key"), F.col("page_id").cast("long")).distinct()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(files, folder)
        for batch in batches:
            rows = _rows([batch])
            yield _batch([(key, page, *place) for key, page in rows for place in index.find(key, page)], CAPTURES)

    order = ["url_key", "page_id"]
    return requests.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(find, CAPTURES)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records at the places of ``captures``, and nothing else, from the archives.

    Returns ``page_id, url, record_type, refers_to, payload_digest, payload``;
    a revisit's payload is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _folder(folder)
        name, source, begin, stretch = None, None, 0, b""
        out, size = [], 0
        for file, start, length in _rows(batches):
            if file != name:
                name, source, begin, stretch = file, fs.open_input_file(f"{root}/{file}"), 0, b""
            if not begin <= start <= start + length <= begin + len(stretch):
                begin, stretch = start, source.read_at(max(length, READ_BYTES), start)
            record = parse_record(stretch[start - begin : start - begin + length])
            refers_to = _page_number(record.get("warc-refers-to"))
            out.append(
                (
                    _page_number(record["warc-record-id"]),
                    record.get("warc-target-uri"),
                    record["warc-type"],
                    refers_to,
                    record["warc-payload-digest"].removeprefix("sha256:"),
                    None if record["warc-type"] == "revisit" else record["payload"],
                )
            )
            size += len(record["payload"])
            if size > 8 * READ_BYTES:
                yield _batch(out, RECORDS)
                out, size = [], 0
        yield _batch(out, RECORDS)

    # A place is a few bytes but leads to a whole record: a fixed number of tasks keeps them apart.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = captures.select("file", "start", "length").repartitionByRange(tasks, "file", "start")
    return places.sortWithinPartitions("file", "start").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, look each up through the index and report what its record says.

    Sizes and digests are those of the payloads that were read back; a revisit
    has them from the record that it refers to.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = new_work_dir(spark, "warc")
    index = write_index(write_archives(pages, folder), folder)
    records = read_records(find_captures(pages, index, folder), folder)
    read = written(
        records.select(
            "page_id",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "refers_to",
        ),
        "records-read",
    )
    stored = read.where("record_type = 'response'")
    named = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = read.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    return stored.unionByName(revisits.join(named, "refers_to"))
