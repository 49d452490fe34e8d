"""Web archives (WARC): pages written as records, and archives read back around damage.

Each record is a gzip member of its own.  The reader checks every record: its member, its
lengths and its digest.  After a failed check it searches for the next member that holds a
record, or in plain archives for the next version line, goes on from there, and reports the
bytes in between as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.sources.tables import path_exists

RECORD_SCHEMA = (
    "path string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)
_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/[0-9]\.[0-9]\r\n")
_GZIP = b"\x1f\x8b\x08"
#: Bytes read ahead.
_AHEAD = 1 << 20
#: Records that a task passes on at once.
_ROWS = 500


class Damaged(ValueError):
    """A record that fails a check."""


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in [*headers, ("Content-Length", str(len(block)))] if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + _END + block + _END


def _page_record(page: tuple, date: str) -> bytes:
    """A response with the page, or a revisit that keeps only the HTTP headers."""
    name, url, payload, size, digest, first = page
    again = not pd.isna(first)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + _END
    return _record([
        ("WARC-Type", "revisit" if again else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if pd.isna(name) else int(name)}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]|")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", f"<urn:page:{int(first)}>" if again else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None),
        ("Content-Type", "application/http; msgtype=response"),
    ], http if again else http + payload)


def write_archives(pages: DataFrame, root: str, id_col: str = "page_id", url: str = "url", html: str = "html", shared_bytes: int = 100) -> int:
    """Writes every page as a record below the new folder ``root``; returns the number of records.

    Of pages with equal payloads of at least ``shared_bytes``, the one with the smallest id is
    stored; the others become revisits that refer to it.  A null text is an empty payload.
    Rows without an id are all stored, as are rows that repeat the smallest id.  Each task
    writes one file under a hidden name and renames it when it is whole, so a task that runs
    again replaces its own file.
    """
    if path_exists(pages.sparkSession, root):
        raise FileExistsError(f"{root} exists already")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    first = rows.where(F.col("size") >= shared_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    joined = rows.join(first.select("digest", "first").hint("shuffle_hash"), "digest", "left")
    records = joined.select("id", "url", F.when(F.col("id") > F.col("first"), None).otherwise(F.col("payload")).alias("payload"),
                            "size", "digest", F.when(F.col("id") > F.col("first"), F.col("first")).alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(root)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        hidden, written = f"{folder}/_{name}-{uuid.uuid4().hex}", 0
        store.create_dir(folder)
        with store.open_output_stream(hidden, compression=None) as out:
            for batch in batches:
                for page in batch.astype({"id": object, "first": object}).itertuples(index=False):
                    out.write(gzip.compress(_page_record(page, date), 6, mtime=0))
                    written += 1
        if written:
            store.move(hidden, f"{folder}/{name}")
        else:
            store.delete_file(hidden)
        yield pd.DataFrame({"records": [written]})

    return records.mapInPandas(write, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


class _Archive:
    """The bytes of a file from any place on, read ahead in blocks."""

    def __init__(self, path: str):
        store, inner = _store(path)
        self.file = store.open_input_file(inner)
        self.size = self.file.size()
        self.start, self.held = 0, b""

    def at(self, start: int, size: int) -> bytes:
        if not self.start <= start <= start + size <= self.start + len(self.held):
            self.file.seek(min(start, self.size))
            self.start, self.held = start, self.file.read(max(size, _AHEAD))
        return self.held[start - self.start : start - self.start + size]

    def member(self, start: int, most: int | None = None) -> tuple[bytes, int]:
        """The content of the gzip member at ``start`` (its first ``most`` bytes, if given), and where it ends."""
        unzip, parts, at, size = zlib.decompressobj(31), [], start, 1 << 12
        while not unzip.eof:
            chunk = self.at(at, size)
            if not chunk:
                raise Damaged("member is cut off")
            try:
                parts.append(unzip.decompress(chunk, most or 0))
            except zlib.error as error:
                raise Damaged("member does not unzip") from error
            at, size = at + len(chunk), min(2 * size, _AHEAD)
            if most and parts[0]:
                break
        return b"".join(parts), at - len(unzip.unused_data)

    def plain(self, start: int) -> tuple[bytes, int]:
        """The record at ``start`` of an archive that is not zipped, and where it ends."""
        head, mark, _ = self.at(start, 1 << 16).partition(_END)
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*(\r\n|$)", head)
        end = start + len(head) + len(_END) + int(length[1]) + len(_END) if mark and length else 0
        if not end or end > self.size or self.at(end - len(_END), len(_END)) != _END:
            raise Damaged("length does not fit")
        return self.at(start, end - start), end

    def next_record(self, start: int) -> int:
        """The next place from ``start`` on where a record seems to begin, or the end of the file."""
        while start < self.size:
            ahead = self.at(start, _AHEAD)
            for found in re.finditer(re.escape(_GZIP) + b"|" + _VERSION.pattern, ahead):
                at = start + found.start()
                if found[0] != _GZIP or self._holds_record(at):
                    return at
            start += max(len(ahead) - 16, 1) if start + len(ahead) < self.size else len(ahead)
        return self.size

    def _holds_record(self, start: int) -> bool:
        try:
            return self.member(start, 16)[0].startswith(b"WARC/")
        except Damaged:
            return False


def _digest_fits(given: str, payload: bytes) -> bool:
    """Whether a labelled digest, in hex or base 32, is that of the payload; unknown labels count as fitting."""
    label, _, value = given.partition(":")
    if label.lower() not in ("sha1", "sha256"):
        return True
    own = hashlib.new(label.lower(), payload)
    return value.lower() == own.hexdigest() or value.upper().rstrip("=") == base64.b32encode(own.digest()).decode().rstrip("=")


def _parsed(data: bytes, payloads: bool) -> tuple:
    """The columns of a record from ``record_type`` on."""
    head, mark, rest = data.partition(_END)
    if not mark or not _VERSION.match(head + b"\r\n"):
        raise Damaged("no version line")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    if not all(colon or name[:1] in (" ", "\t") for name, colon, _ in lines):
        raise Damaged("header is broken")
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    length = headers.get("content-length", "")
    if not length.isdecimal() or rest[int(length) :] != _END:
        raise Damaged("length does not fit")
    payload, size, kind = rest[: -len(_END)], None, headers.get("warc-type")
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
        if kind == "revisit" and (told := re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*(\r\n|$)", http)):
            size = int(told[1])
    digest = headers.get("warc-payload-digest")
    if kind != "revisit":
        size = len(payload)
        if digest and not _digest_fits(digest, payload):
            raise Damaged("digest does not fit")
        digest = digest or f"sha256:{hashlib.sha256(payload).hexdigest()}"
    names = (headers.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to", "warc-target-uri"))
    return kind, *names, digest, size, payload if payloads else None


def _salvaged(path: str, payloads: bool) -> Iterator[tuple]:
    """Every record of an archive that passes its checks, and the gaps between them."""
    archive = _Archive(path)
    at = gap = 0
    problem = None
    with archive.file:
        while at < archive.size:
            try:
                data, end = archive.member(at) if archive.at(at, 3) == _GZIP else archive.plain(at)
                record = _parsed(data, payloads)
            except Damaged as damage:
                problem = problem or str(damage)
                at = archive.next_record(at + 1)
                continue
            if problem:
                yield path, gap, at, problem, *[None] * 7
                problem = None
            yield path, at, end, None, *record
            at = gap = end
        if problem:
            yield path, gap, archive.size, problem, *[None] * 7


def read_archives(spark: SparkSession, root: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``root``: RECORD_SCHEMA, ``problem`` being null for records.

    A gap tells which bytes were passed over and the first check that failed there.  Each
    file is read by one task, which holds one record at a time.  ``payload`` is null without
    ``payloads`` and empty for revisits, whose size and digest are those of the page they
    repeat.  A folder that does not exist, or has no files, holds no records.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], RECORD_SCHEMA)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, held = [], 0
                for row in _salvaged(path, payloads):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) == _ROWS or held > _AHEAD:
                        yield _frame(rows)
                        rows, held = [], 0
                yield _frame(rows)

    return files.mapInPandas(read, RECORD_SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_COLUMNS).astype({"payload_bytes": "Int64"})


def page_records(records: DataFrame) -> DataFrame:
    """The records of ``write_archives`` by page: page_id, payload_bytes, payload_digest (hex), record_type, refers_to."""
    page = lambda name: F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return records.where("problem is null and record_id like 'urn:page:%'").select(
        page("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
