"""Read and write directories of WARC archives as DataFrames. Files are streamed inside Spark tasks."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from normwright.errors import InputError
from normwright.operators.frames import align_schema
from normwright.sources.files import TaskFolder, apply_file_action, list_files
from normwright.sources.scratch import materialize
from normwright.sources.storage import Location, PathLike

# Maps record columns to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "stated_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "other_fields": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

_READ_SCHEMA = RECORD_SCHEMA.append(pa.field("path", pa.string()))
_FIELD_TO_COLUMN = {field.lower(): column for column, field in HEADER_FIELDS.items()}
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_LONGEST_LINE = 1 << 24
_LONGEST_BLOCK = (1 << 31) - 1024
_BYTES_PER_BATCH = 4 << 20


def write_warc(records: DataFrame, root: PathLike, archive_bytes: int = 1 << 30) -> int:
    """Write records to the new or empty directory `root` and return the number of archives written.

    Columns outside `RECORD_SCHEMA` are ignored, and missing or null fields are omitted. Each record is a separate gzip
    member. Each archive starts with a `warcinfo` record and rolls over once it reaches `archive_bytes`. Only archives
    from task attempts that Spark accepted are committed, so retries neither lose nor duplicate records.
    """
    location = Location(records.sparkSession, root)
    if any(not name.startswith(".") for name in location.names()):
        raise InputError(f"{root} is not empty")
    folder = TaskFolder(location)
    staging = location / folder.staging
    staging.make_folder()
    try:
        aligned = align_schema(records, from_arrow_schema(RECORD_SCHEMA))
        staged_paths = materialize(
            aligned.mapInArrow(
                partial(_stage_archives, folder, archive_bytes), "path string"
            )
        )
        return apply_file_action(staged_paths, root, _commit_archives)
    finally:
        staging.discard()


def read_warc(spark: SparkSession, root: PathLike) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `root` into a DataFrame with the `RECORD_SCHEMA` columns and `path`.

    HTTP messages are split into `http_head` and an undecoded `payload`. A truncated or corrupt file yields its records
    up to the error, followed by a record of type `damaged` with the error message as its payload.
    """
    folder, files = list_files(spark, root)
    archives = files.filter(r"path RLIKE r'(?i)\.warc(\.gz)?\z'").select("path")
    return archives.mapInArrow(partial(_read, folder), from_arrow_schema(_READ_SCHEMA))


def format_record(record: dict) -> bytes:
    """Serialize a record as WARC 1.1, percent-encoding control characters in fields to prevent header injection."""
    http_head = record.get("http_head")
    block = (b"" if http_head is None else http_head.encode() + b"\r\n\r\n") + (
        record.get("payload") or b""
    )
    lines = [
        "WARC/1.1",
        *(
            f"{field}: {record[column]}"
            for column, field in HEADER_FIELDS.items()
            if record.get(column) is not None
        ),
        *(
            f"WARC-Concurrent-To: {record_id}"
            for record_id in record.get("concurrent_to") or ()
            if record_id
        ),
        *filter(None, record.get("other_fields") or ()),
        f"Content-Length: {len(block)}",
    ]
    escaped = (
        (
            line
            if line.isprintable()
            else _CONTROL_CHARS.sub(lambda match: quote(match[0]), line)
        )
        for line in lines
    )
    return b"".join(["\r\n".join(escaped).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield records from an uncompressed stream, raising `ValueError` on the first malformed record."""
    while line := stream.readline(_LONGEST_LINE):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        record, length = _parse_fields(stream)
        if (
            not 0 <= length <= _LONGEST_BLOCK
            or len(block := stream.read(length)) < length
        ):
            raise ValueError("a record's length is missing or more than is there")
        if record.get("content_type", "").lower().startswith("application/http"):
            separator = _END_OF_HEAD.search(block)
            record["http_head"], block = (
                block[: separator.start()].decode(errors="replace"),
                block[separator.end() :],
            )
        yield record | {"payload": block}


def _parse_fields(stream: BinaryIO) -> tuple[dict, int]:
    lines = []
    while (
        line := stream.readline(_LONGEST_LINE).rstrip(b"\r\n").decode(errors="replace")
    ):
        lines.append(
            f"{lines.pop()} {line.strip()}" if lines and line[0] in " \t" else line
        )
    record = {"concurrent_to": [], "other_fields": []}
    length = -1
    for line in lines:
        name, _, value = line.partition(":")
        if (name := name.lower()) in _FIELD_TO_COLUMN:
            record[_FIELD_TO_COLUMN[name]] = value.strip()
        elif name == "warc-concurrent-to":
            record["concurrent_to"].append(value.strip())
        elif name == "content-length":
            length = int(value)
        else:
            record["other_fields"].append(line)
    return record, length


def _stage_archives(
    folder: TaskFolder, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for first_record in records:
        archive_id = uuid.uuid4()
        path = f"{folder.staging}/{archive_id.hex}.warc.gz"
        warcinfo = {
            "record_type": "warcinfo",
            "record_id": f"<{archive_id.urn}>",
            "date": first_record["date"],
        }
        warcinfo |= {
            "content_type": "application/warc-fields",
            "payload": b"format: WARC File Format 1.1\r\n",
        }
        with folder.create(path) as stream:
            for record in chain([warcinfo, first_record], records):
                stream.write(zlib.compress(format_record(record), level=3, wbits=31))
                if record is not warcinfo and stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"path": [path]})


def _commit_archives(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[str]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            folder.move(path, path.rpartition("/")[2])
            yield path


def _read(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_archive_records(folder, path):
            records.append(record | {"path": path})
            batch_bytes += len(record["payload"]) + 512
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, _READ_SCHEMA)
                records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _READ_SCHEMA)


def _read_archive_records(folder: TaskFolder, path: str) -> Iterator[dict]:
    """Yield an archive's records, reporting corruption as a `damaged` record.

    Other errors may be transient, so they propagate and fail the task attempt.
    """
    with io.BufferedReader(folder.open(path), 1 << 20) as stream:
        try:
            yield from parse_records(
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2)[:2] == b"\x1f\x8b"
                else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"record_type": "damaged", "payload": str(error).encode()}
