"""Web archives with a two-level capture index.

Pages become WARC records, one gzip member each, in files that tasks write in
parallel. A payload that another record holds is stored once; later records
refer to it. The index lists all captures by reversed host and path in sorted,
compressed blocks, with a sparse directory of the first line of each block. A
lookup searches the directory, reads one block, searches it, and reads one range
of one archive.

Files are read and written through Arrow's file systems, so a folder may be on any
store that they reach. Names are new for each attempt of a task and only those of
finished tasks are listed, so a lost executor leaves no half-written file in use.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_left
from collections import OrderedDict
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import scratch_path, stored
from tallyspark.sources.files import read_table

#: Payloads of fewer bytes are always stored.
LEAST_SHARED = 1000
#: Index lines in a block.
BLOCK_LINES = 1000
CAPTURED = "1970-01-01T00:00:00Z"

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LEVEL = 3


def url_key(url: str | None) -> str:
    """The sorting key of a URL: host labels from the last to the first, then path and query. Empty for null.

    It depends only on the text that a record's header keeps of the URL. One that is no
    valid URL counts as text without a host.
    """
    url = _text(url)
    try:
        parts = urlsplit(url.strip()) if "[" not in url else None
    except ValueError:
        parts = None
    if parts is None or not parts.netloc:
        key = url
    else:
        host, _, port = parts.netloc.rpartition("@")[2].lower().partition(":")
        key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
        key += f"?{parts.query}" if parts.query else ""
    return re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", key)


def index_entry(url: str | None, page_id: int | None) -> str:
    """What the index line of a capture begins with."""
    return f"{url_key(url)} {'-' if page_id is None else page_id} "


class Archive(NamedTuple):
    """A finished archive: its folder, and first line and name of each part of its index, in order."""

    folder: str
    parts: list[tuple[str, str]]


class Record(NamedTuple):
    """A record as stored: named fields and payload, which a revisit does not have."""

    fields: dict[str, str]
    payload: bytes


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'-' if page_id is None else page_id}>"


def _text(value: str | None) -> str:
    return re.sub(r"[\r\n]", " ", value or "")


def make_record(page: dict[str, Any]) -> bytes:
    """One compressed record of a page with ``page_id``, ``url``, ``html``, ``digest``, and ``refers_to`` and ``refers_url`` if it is a revisit."""
    payload = (page["html"] or "").encode()
    http = _HTTP.format(len(payload)).encode()
    fields = {
        "WARC-Type": "revisit" if page["revisit"] else "response",
        "WARC-Record-ID": _page_uri(page["page_id"]),
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": _text(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["revisit"]:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _page_uri(page["refers_to"]), "WARC-Refers-To-Target-URI": _text(page["refers_url"])}
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + http + payload + b"\r\n\r\n", _LEVEL, mtime=0)


def parse_record(data: bytes) -> Record:
    """Read one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return Record(fields, block.partition(b"\r\n\r\n")[2])


def shared_payloads(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``revisit``, ``refers_to`` and ``refers_url`` to pages (page_id, url, html).

    Of pages with equal payloads of LEAST_SHARED bytes or more, that with the
    largest id keeps it and the others refer to it. Rows that repeat that id
    keep theirs too. Only digests are grouped; pages are then joined by their
    own id, so a payload that a third of all pages share lands in no single task.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    large = pages.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", "url", "digest")
    kept = large.groupBy(F.col("digest").alias("kept_digest")).agg(F.count("*").alias("n"), F.max(F.struct("page_id", "url")).alias("kept")).where("n > 1")
    revisits = (
        large.join(kept, F.col("digest") == F.col("kept_digest"))
        .where("not page_id <=> kept.page_id")
        .select(F.col("page_id").alias("own_id"), "kept_digest", F.col("kept.page_id").alias("refers_to"), F.col("kept.url").alias("refers_url"))
        .distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("kept_digest"))
    return pages.join(revisits, same, "left").select(
        "page_id", "url", "html", "digest", F.col("kept_digest").isNotNull().alias("revisit"), "refers_to", "refers_url"
    )


def write_archive(pages: DataFrame, folder: str) -> Archive:
    """Write all pages (page_id, url, html) as WARC files with their index into the new ``folder``.

    Null URLs and pages are kept as empty ones.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _folder(folder)
        files.create_dir(root, recursive=True)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            lines = []
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            for page in _rows(batch):
                record = make_record(page)
                out.write(record)
                lines.append((index_entry(page["url"], page["page_id"]), f"{name} {at} {len(record)}"))
                at += len(record)
            yield pd.DataFrame(lines, columns=["entry", "place"])
        if out:
            out.close()

    lines = stored(shared_payloads(pages).mapInPandas(write, "entry string, place string"), "captures")
    return Archive(folder, write_index(lines, folder))


def _rows(batch: pd.DataFrame) -> Iterator[dict[str, Any]]:
    columns = [[None if pd.isna(v) else v for v in batch[c]] for c in batch.columns]
    for values in zip(*columns):
        row = dict(zip(batch.columns, values))
        yield {k: int(v) if k in ("page_id", "refers_to") and v is not None else v for k, v in row.items()}


def write_index(lines: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Sort index lines (entry, place) over the cluster and write each range as blocks with a directory.

    Returns one row per range, at most as many as there are shuffle partitions.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _folder(folder)
        name, rest, directory, at, first, out = uuid.uuid4().hex, [], [], 0, None, None
        for batch in (*batches, None):
            rest += [] if batch is None else (batch["entry"] + batch["place"]).tolist()
            while len(rest) >= BLOCK_LINES or batch is None and rest:
                out = out or files.open_output_stream(f"{root}/{name}.index.gz", compression=None)
                block, rest = rest[:BLOCK_LINES], rest[BLOCK_LINES:]
                data = gzip.compress("\n".join(block).encode(), mtime=0)
                out.write(data)
                directory.append(f"{block[0]} {at} {len(data)}")
                at, first = at + len(data), first or block[0]
        if out:
            out.close()
            with files.open_output_stream(f"{root}/{name}.directory", compression=None) as f:
                f.write("\n".join(directory).encode())
            yield pd.DataFrame({"first": [first], "part": [name]})

    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartitionByRange(n, "entry").sortWithinPartitions("entry", "place")
    return sorted((r["first"], r["part"]) for r in ordered.mapInPandas(write, "first string, part string").collect())


class _Cache(OrderedDict):
    """Keeps the last results of a function."""

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size = make, size

    def __call__(self, *key):
        if key not in self:
            self[key] = self.make(*key)
            if len(self) > self.size:
                self.popitem(last=False)
        self.move_to_end(key)
        return self[key]


class CaptureIndex:
    """Finds and reads captures of an archive."""

    def __init__(self, archive: Archive):
        self.files, self.root = _folder(archive.folder)
        self.parts = archive.parts
        self.firsts = [first for first, _ in archive.parts]
        self.directory = _Cache(self._read_directory, 16)
        self.block = _Cache(self._read_block, 32)
        self.open = _Cache(lambda name: self.files.open_input_file(f"{self.root}/{name}"), 64)
        self.payload = _Cache(self._read_payload, 64)

    def _read_directory(self, part: str) -> tuple[list[str], list[tuple[int, int]]]:
        with self.files.open_input_file(f"{self.root}/{part}.directory") as f:
            lines = [line.rsplit(" ", 2) for line in f.read().decode().split("\n")]
        return [first for first, _, _ in lines], [(int(at), int(size)) for _, at, size in lines]

    def _read_block(self, part: str, at: int, size: int) -> list[str]:
        return gzip.decompress(self.open(f"{part}.index.gz").read_at(size, at)).decode().split("\n")

    def find(self, prefix: str) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of every capture whose index line begins with ``prefix``, in order."""
        for k in range(max(0, bisect_left(self.firsts, prefix) - 1), len(self.parts)):
            if self.firsts[k] > prefix and not self.firsts[k].startswith(prefix):
                return
            firsts, places = self.directory(self.parts[k][1])
            for b in range(max(0, bisect_left(firsts, prefix) - 1), len(firsts)):
                if firsts[b] > prefix and not firsts[b].startswith(prefix):
                    return
                lines = self.block(self.parts[k][1], *places[b])
                for line in lines[bisect_left(lines, prefix) :]:
                    if not line.startswith(prefix):
                        return
                    name, at, size = line.rsplit(" ", 3)[1:]
                    yield name, int(at), int(size)

    def read(self, name: str, at: int, size: int) -> Record:
        return parse_record(self.open(name).read_at(size, at))

    def _read_payload(self, entry: str, digest: str) -> bytes:
        for place in self.find(entry):
            record = self.read(*place)
            if record.fields["WARC-Type"] == "response" and record.fields["WARC-Payload-Digest"] == digest:
                return record.payload
        raise ValueError(f"no stored payload {digest} for {entry}")

    def full_payload(self, record: Record) -> bytes:
        """The payload of a record, from the one it refers to if it is a revisit."""
        if record.fields["WARC-Type"] == "response":
            return record.payload
        page = record.fields["WARC-Refers-To"][len("<urn:page:") : -1]
        return self.payload(f"{url_key(record.fields['WARC-Refers-To-Target-URI'])} {page} ", record.fields["WARC-Payload-Digest"])


CAPTURE = "page_id bigint, url string, html string, record_type string, refers_to bigint, payload_digest string"


def read_captures(wanted: DataFrame, archive: Archive, html: bool = True) -> DataFrame:
    """Every capture of the ``wanted`` pages (page_id, url), with its full payload.

    Lookups are sorted like the index, so a task reads a few neighbouring
    blocks. A page captured several times has several rows; one that was never
    captured has none. Without ``html`` that column holds null. The digest is
    computed from the payload and a payload that does not fit its record
    raises an error. Also gives ``payload_bytes``.
    """

    @F.pandas_udf("string")
    def entry(urls: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([index_entry(u, None if pd.isna(i) else int(i)) for u, i in zip(urls, ids)], dtype=object)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(archive)
        for batch in batches:
            rows = []
            for wanted_entry in batch["entry"]:
                for place in index.find(wanted_entry):
                    record = index.read(*place)
                    payload = index.full_payload(record)
                    digest = hashlib.sha1(payload).hexdigest()
                    if record.fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                        raise ValueError(f"damaged record at {place}")
                    own, refers = (_page_number(record.fields.get(f)) for f in ("WARC-Record-ID", "WARC-Refers-To"))
                    text = payload.decode() if html else None
                    rows.append((own, record.fields["WARC-Target-URI"], text, record.fields["WARC-Type"], refers, digest, len(payload)))
            frame = pd.DataFrame(rows, columns=["page_id", "url", "html", "record_type", "refers_to", "payload_digest", "payload_bytes"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    entries = wanted.select(entry("url", F.col("page_id").cast("string")).alias("entry")).distinct()
    n = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = entries.repartitionByRange(n, "entry").sortWithinPartitions("entry")
    return ordered.mapInPandas(look_up, f"{CAPTURE}, payload_bytes bigint")


def _page_number(uri: str | None) -> int | None:
    page = (uri or "<urn:page:->")[len("<urn:page:") : -1]
    return None if page == "-" else int(page)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages, then look each one up and read it back."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages, scratch_path(spark, "archive"))
    return read_captures(pages, archive, html=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
