"""Write WARC archives, make them seekable, and read records by offset.

An archive stored as one gzip stream can only be read sequentially. :func:`normalise_archives`
decompresses it once, rewrites each record as a separate gzip member and writes a sidecar offset
index. Payloads are streamed between files; only digests are shuffled, to detect duplicates.
"""

import base64
import gzip
import hashlib
import io
import itertools
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import storage
from textsieve.llm.batches import map_rows
from textsieve.llm.rows import text_or_empty
from textsieve.operators.relational import lookup_join
from textsieve.runtime import materialize

ARCHIVE_BYTES = 512 << 20
ARCHIVE_RECORDS = 100_000
INDEX_SUFFIX = ".idx"
GZIP_WINDOW = 31
END_OF_RECORD = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

CATALOG_SCHEMA = (
    "archive string, record_no long, page_id long, record_id string,"
    " payload_bytes long, payload_digest string"
)
ARCHIVES_SCHEMA = "archive string, source string, n_records long, n_bytes long"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, url string, record_id string"
RECORDS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
    " url string, record_id string, archive string, offset long, payload binary"
)


class Record(NamedTuple):
    """A WARC record: the raw header, including its trailing blank line, and the content block."""

    head: bytes
    block: bytes

    @classmethod
    def build(cls, fields: dict[str, object], block: bytes) -> "Record":
        fields = {**fields, "Content-Length": len(block)}
        lines = (
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return cls(f"WARC/1.1\r\n{''.join(lines)}\r\n".encode(), block)

    def fields(self) -> dict[str, str]:
        return _parse_header_fields(self.head)

    def to_bytes(self) -> bytes:
        return self.head + self.block + END_OF_RECORD


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name."""
    lines = header.decode(errors="replace").split("\n")[1:]
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    return {name.lower(): value.strip() for name, value in pairs}


def read_stream(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed archive. Raise ValueError if truncated or malformed."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length = int(_parse_header_fields(header).get("content-length", -1))
        if not lines[-1] or length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("A WARC record is cut off or has no length")
        yield Record(header, block)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows as response records, one gzip stream per file.

    Returns the record catalog, which is also saved to ``folder/_catalog``. A null ``html`` becomes
    an empty payload, a null ``url`` becomes ``about:blank`` and a null ``page_id`` stays null.
    Duplicate rows each get a record, other columns are ignored, and empty input writes no archives.
    """
    folder = storage.qualify_path(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    write = partial(_write_partition, folder, date, archive_bytes, level)
    return storage.commit_files(
        map_rows(payloads, write, CATALOG_SCHEMA), f"{folder}/_catalog"
    )


def _write_partition(
    folder: str, date: str, archive_bytes: int, level: int, pages: Iterator[dict]
) -> Iterator[tuple]:
    for archive_no, first_page in enumerate(pages):
        stem = f"part-{TaskContext.get().partitionId():05}-{archive_no:04}"
        file = storage.StagedFile(folder)
        compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
        entries, size = [], 0
        for record_no, page in enumerate(itertools.chain([first_page], pages)):
            digest = payload_digest(page["payload"])
            record_id = uuid.uuid5(
                uuid.NAMESPACE_URL, f"{folder}/{stem}#{record_no}:{digest}"
            ).urn
            data = _build_response_record(page, record_id, digest, date).to_bytes()
            file.write(compressor.compress(data))
            entries.append(
                (record_no, page["page_id"], record_id, len(page["payload"]), digest)
            )
            size += len(data)
            if size >= archive_bytes or len(entries) >= ARCHIVE_RECORDS:
                break
        file.write(compressor.flush())
        archive = file.publish(f"{stem}-{file.checksum:08x}.warc.gz")
        yield from ((archive, *entry) for entry in entries)


def _build_response_record(
    page: dict, record_id: str, digest: str, date: str
) -> Record:
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return Record.build(fields, http_header.encode() + page["payload"])


def find_revisits(catalog: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Find duplicate records by payload digest, treating the lowest ``page_id`` as the original.

    Payloads smaller than ``min_payload_bytes`` are never revisits. Null ids sort last, and ties
    are broken by ``record_id``.
    """
    candidates = catalog.filter(F.col("payload_bytes") >= min_payload_bytes)
    sort_key = F.struct(F.isnull("page_id"), "page_id", "record_id")
    originals = (
        candidates.groupBy("payload_digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr(
            "payload_digest",
            "original.page_id AS refers_to",
            "original.record_id AS original_id",
        )
    )
    duplicates = lookup_join(
        candidates, materialize(originals), ["payload_digest"], "record_id"
    )
    return duplicates.filter("record_id != original_id").select(
        "archive", "record_no", "refers_to", "original_id"
    )


def normalise_archives(
    archives: DataFrame, folder: str, revisits: DataFrame | None = None, level: int = 4
) -> DataFrame:
    """Rewrite the files listed in ``archive`` with one gzip member per record, and index them.

    Each file is streamed record by record in one task, regardless of its gzip member boundaries.
    Records are copied byte for byte, except that payloads are dropped from those in ``revisits``
    (see :func:`find_revisits`). The index is ``<archive>.idx``, with one JSON line per record.
    Returns one row per new archive, also saved to ``folder/_archives``. Null and duplicate paths
    are skipped; a corrupt archive fails the job.
    """
    folder = storage.qualify_path(archives.sparkSession, folder)
    sources = archives.select("archive").dropna().distinct()
    if revisits is not None:
        # The size of each collected list is bounded by the number of records in its archive.
        agg = F.collect_list(F.struct("record_no", "refers_to", "original_id")).alias(
            "revisits"
        )
        sources = sources.join(revisits.groupBy("archive").agg(agg), "archive", "left")
    tasks = storage.repartition_work(materialize(sources), "archive")
    written = map_rows(
        tasks, partial(map, partial(_normalise_archive, folder, level)), ARCHIVES_SCHEMA
    )
    return storage.commit_files(written, f"{folder}/_archives")


def _normalise_archive(folder: str, level: int, task: dict) -> tuple:
    source = task["archive"]
    revisits = {revisit["record_no"]: revisit for revisit in task.get("revisits") or ()}
    archive = storage.StagedFile(folder)
    index = storage.StagedFile(folder)
    n_records = 0
    with storage.open_file(source) as file, gzip.open(file) as decompressed:
        for record in read_stream(decompressed):
            if n_records in revisits:
                record = _build_revisit_record(record, revisits[n_records])
            member, fields = (
                gzip.compress(record.to_bytes(), level, mtime=0),
                record.fields(),
            )
            entry = {
                "offset": archive.size,
                "length": len(member),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "record_id": fields.get("warc-record-id"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            archive.write(member)
            n_records += 1
    name = (
        f"{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}-{archive.checksum:08x}.warc.gz"
    )
    index.publish(name + INDEX_SUFFIX)
    return archive.publish(name), source, n_records, archive.size


def _build_revisit_record(response: Record, revisit: dict) -> Record:
    response_fields = response.fields()
    preserved_fields = (
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Payload-Digest",
        "X-Page-ID",
        "Content-Type",
    )
    fields = {
        "WARC-Type": "revisit",
        **{name: response_fields.get(name.lower()) for name in preserved_fields},
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{revisit['original_id']}>",
        "X-Refers-To-Page-ID": revisit["refers_to"],
    }
    return Record.build(
        fields, response.block.partition(END_OF_RECORD)[0] + END_OF_RECORD
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the index entries of the normalised archives listed in ``archive``, in file order."""

    def read_entries(tasks: Iterator[dict]) -> Iterator[tuple]:
        for task in tasks:
            with storage.open_lines(task["archive"] + INDEX_SUFFIX) as lines:
                yield from (
                    (task["archive"], *json.loads(line).values()) for line in lines
                )

    paths = archives.select("archive").dropna()
    return map_rows(
        storage.repartition_work(paths, "archive"), read_entries, INDEX_SCHEMA
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch records by ``archive``, ``offset`` and ``length`` for any subset of an index.

    Size and digest describe the full payload. For a response they are computed from the payload,
    and a mismatch with the header's SHA-1 raises an error. For a revisit they come from the
    headers, and ``payload`` is null.
    """
    return map_rows(
        index.select("archive", "offset", "length"), _fetch_records, RECORDS_SCHEMA
    )


def _fetch_records(entries: Iterator[dict]) -> Iterator[tuple]:
    for archive, group in itertools.groupby(entries, itemgetter("archive")):
        with storage.open_file(archive) as file:
            for entry in group:
                member = file.read_at(entry["length"], entry["offset"])
                (record,) = read_stream(
                    io.BytesIO(zlib.decompress(member, GZIP_WINDOW))
                )
                *columns, payload = _record_to_row(record)
                yield *columns, archive, entry["offset"], payload


def _record_to_row(record: Record) -> tuple:
    fields = record.fields()
    http = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = record.block.partition(END_OF_RECORD)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") == "revisit":
        size = _parse_optional_int(_parse_header_fields(http).get("content-length"))
        payload = None
    else:
        size = len(payload)
        expected = digest
        digest = payload_digest(payload)
        if (
            algorithm == "sha1"
            and len(expected) == len(digest)
            and expected.upper() != digest
        ):
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} has another digest"
            )
    return (
        _parse_optional_int(fields.get("x-page-id")),
        size,
        digest or None,
        fields.get("warc-type"),
        _parse_optional_int(fields.get("x-refers-to-page-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-record-id"),
        payload,
    )


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
