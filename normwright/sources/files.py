"""Read and write folders of raw files as DataFrames of (`path`, `modified_at`, `content`).

Paths are relative to a root folder. Listing, reading and writing all run on executors. Spark's `binaryFile` source
is not used because it silently skips empty files, which must be reported, and keeps the whole listing on the driver.
"""

import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from normwright.errors import InputError
from normwright.functions.sql import literal
from normwright.operators.frames import with_columns, union_widening
from normwright.operators.skew import (
    get_largest_input_bytes,
    get_parallelism,
    estimate_task_count,
)
from normwright.sources.scratch import materialize_with_metrics
from normwright.sources.storage import Location, PathLike
from normwright.sources.tables import RUN_FOLDER_PATTERN, generate_run_id

FILE_SCHEMA = "path string, modified_at timestamp_ntz, content binary"

# Folder directly under the root where jobs that process site folders store their own tables.
REPORTS_FOLDER = "_reports"

# Maximum number of subfolders a task lists in addition to its assigned folders. The rest go to the next round.
FOLDERS_PER_TASK = 512

# Folders reserved by the library. These are the only folders excluded from listings.
_RESERVED_FOLDER_PATTERN = re.compile(
    f"(?:^{REPORTS_FOLDER}|(?:^|/){RUN_FOLDER_PATTERN})/"
)
# SQL predicate that is true if `path` is reserved or is not a valid, normalized path under a root.
IS_UNSAFE_PATH = f"""(path RLIKE {literal(_RESERVED_FOLDER_PATTERN.pattern)} OR contains(path, char(0))
    OR exists(split(path, '/'), part -> part IN ('', '.', '..') OR octet_length(part) > 255))"""

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "size": pa.int64()}
)
_BYTES_PER_BATCH = 16 << 20
_BYTES_PER_TASK = 32 << 20
# Files from a table reach Python in batches of thousands, so a worker holds nearly its whole partition in memory.
_TABLE_BYTES_PER_TASK = 2 << 20


class TaskFolder:
    """Executor-side access to a root folder. File writes are atomic, even when a task is retried."""

    def __init__(self, root: Location):
        self._uri = re.sub("^s3[an]:", "s3:", root.uri)
        run_id = generate_run_id()
        self.staging = f".{run_id}.partial"
        self._archive = f".{run_id}.old"
        self._opened: tuple[FileSystem, str] | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_opened": None}

    def locate(self, path: str) -> tuple[FileSystem, str]:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path} leads out of its folder")
        self._opened = self._opened or FileSystem.from_uri(self._uri)
        fs, root = self._opened
        return fs, posixpath.join(root, path)

    @contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Yield a stream to a staging file, and rename the file to `path` once the write completes."""
        staging_path = f"{self.staging}/{uuid.uuid4().hex}"
        fs, full_path = self._prepare(staging_path)
        with fs.open_output_stream(
            full_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        fs.move(full_path, self._prepare(path)[1])

    def open(self, path: str) -> BinaryIO:
        fs, full_path = self.locate(path)
        return fs.open_input_file(full_path)

    def read(self, path: str, tail: int | None = None) -> bytes:
        with self.open(path) as stream:
            stream.seek(max(stream.size() - tail, 0) if tail else 0)
            return stream.read()

    def back_up(self, path: str) -> None:
        """Copy a file to this run's archive, unless another task attempt already did.

        The file is read first: if no backup exists after the read, no other attempt can have overwritten it yet.
        """
        content = self.read(path)
        archive_path = f"{self._archive}/{path}"
        fs, full_path = self.locate(archive_path)
        if not fs.get_file_info(full_path).is_file:
            with self.create(archive_path) as stream:
                stream.write(content)

    def retire(self, path: str) -> None:
        """Move a file to this run's archive."""
        self.move(path, f"{self._archive}/{path}")

    def move(self, path: str, target: str) -> None:
        """Move a file, unless an earlier task attempt already did."""
        fs, full_path = self.locate(path)
        if fs.get_file_info(full_path).is_file:
            fs.move(full_path, self._prepare(target)[1])

    def _prepare(self, path: str) -> tuple[FileSystem, str]:
        fs, full_path = self.locate(path)
        fs.create_dir(posixpath.dirname(full_path))
        return fs, full_path


def split_path(files: DataFrame) -> DataFrame:
    """Add `folder` and `name` columns by splitting `path` at its last slash."""
    return with_columns(
        files,
        folder="regexp_extract(path, '(?s)^(.*)/')",
        name="substring_index(path, '/', -1)",
    )


def has_entries(root: Location) -> bool:
    """Return whether `root` is a folder that contains anything other than reserved folders."""
    return any(
        not _RESERVED_FOLDER_PATTERN.search(f"{name}/") for name in root.each_name()
    )


def list_files(spark: SparkSession, root: PathLike) -> tuple[TaskFolder, DataFrame]:
    """Return the base folder and a listing of each file's relative `path`, `modified_at` and `size`.

    Folders are traversed in rounds, each of which distributes the pending folders across all tasks. The listing's
    partition count is based on the total file size.
    """
    location = Location(spark, root)
    if not location.exists():
        raise InputError(f"{root} does not exist")
    folder, start = (
        (TaskFolder(location), "")
        if location.is_folder()
        else (TaskFolder(location.parent), location.name)
    )
    pending = spark.range(1, numPartitions=1).selectExpr(f"{literal(start)} AS path")
    listings = []
    total_bytes = 0
    while True:
        lazy_entries = pending.mapInArrow(
            partial(_walk_partition, folder), from_arrow_schema(_LISTING_SCHEMA)
        )
        entries, metrics = materialize_with_metrics(
            lazy_entries, folders="count_if(size IS NULL)", size="sum(size)"
        )
        listings.append(entries.filter("size IS NOT NULL"))
        total_bytes += metrics["size"] or 0
        if not metrics["folders"]:
            return folder, union_widening(*listings).repartition(
                estimate_task_count(spark, total_bytes, _BYTES_PER_TASK), "path"
            )
        pending = (
            entries.filter("size IS NULL")
            .select("path")
            .repartition(get_parallelism(spark), "path")
        )


def fetch_files(
    folder: TaskFolder,
    listing: DataFrame,
    wanted: str = "true",
    tail: int | None = None,
) -> DataFrame:
    """Return the files in `listing` with their content, or only its last `tail` bytes.

    Only files that match the SQL predicate `wanted` on `path`, `folder` or `name` are read. Content is null for all
    other files and for files that cannot be opened.
    """
    flagged_files = split_path(listing).selectExpr(
        "path", "modified_at", f"{wanted} AS wanted"
    )
    return flagged_files.mapInArrow(
        partial(_fetch_partition, folder, tail), FILE_SCHEMA
    )


def read_files(
    spark: SparkSession, root: PathLike, wanted: str = "true", tail: int | None = None
) -> DataFrame:
    """Read all files under the folder `root`, or the single file `root`. See `fetch_files`."""
    return fetch_files(*list_files(spark, root), wanted, tail)


def resolve_files(
    spark: SparkSession, source: PathLike | DataFrame, wanted: str = "true"
) -> DataFrame:
    """Return the files from a DataFrame or path, with a partition count based on their total size.

    Files that do not match the SQL predicate `wanted` have null content.
    """
    if not isinstance(source, DataFrame):
        return read_files(spark, source, wanted)
    files = with_columns(
        split_path(source), content=f"if({wanted}, content, NULL)"
    ).select(source.columns)
    # Spark's estimate is close to 2 ** 63 when the size is unknown.
    size_bytes = (
        estimated_bytes
        if (estimated_bytes := get_largest_input_bytes(source)) < 1 << 60
        else 0
    )
    return files.repartition(
        estimate_task_count(spark, size_bytes, _TABLE_BYTES_PER_TASK), "path"
    )


def write_files(files: DataFrame, root: PathLike) -> int:
    """Write each row as a file under `root` and return the file count. An unsafe path fails the job."""
    return apply_file_action(
        resolve_files(files.sparkSession, files.select("path", "content")),
        root,
        _write_partition,
    )


def copy_files(spark: SparkSession, source: PathLike, root: PathLike) -> int:
    """Copy the file `source`, or the files under that folder, into `root` byte for byte and return the file count."""
    folder, listing = list_files(spark, source)
    return apply_file_action(listing, root, partial(_copy_partition, folder))


def archive_files(paths: DataFrame, root: PathLike) -> int:
    """Move stale files to the hidden folder `.<run>.old` under `root` and return the file count."""
    return apply_file_action(paths.select("path"), root, _archive_partition)


def apply_file_action(
    rows: DataFrame,
    root: PathLike,
    action: Callable[[TaskFolder, Iterator[pa.RecordBatch]], Iterator[str]],
) -> int:
    """Run `action` on each partition of `rows` with the folder `root`, and return the number of paths it yields."""
    location = Location(rows.sparkSession, root)
    folder = TaskFolder(location)
    staging = location / folder.staging
    staging.make_folder()

    def apply_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"files": [sum(1 for _ in action(folder, batches))]})

    try:
        return sum(
            row.files
            for row in rows.mapInArrow(apply_and_count, "files bigint").collect()
        )
    finally:
        staging.discard()


def _walk_partition(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files at the given paths. Folders deferred to the next round have a null size."""
    (fs, base_path), folder_budget = folder.locate(""), FOLDERS_PER_TASK
    for batch in batches:
        stack = fs.get_file_info(
            [base_path + path for path in batch["path"].to_pylist()]
        )
        entries = []
        while stack:
            current = stack.pop()
            for info in (
                [current]
                if current.is_file
                else fs.get_file_info(FileSelector(current.path, True))
            ):
                path = info.path.removeprefix(base_path)
                if info.is_file:
                    entries.append(
                        {
                            "path": path,
                            "modified_at": info.mtime_ns // 1000,
                            "size": info.size,
                        }
                    )
                elif (
                    info.type == FileType.Directory
                    and not _RESERVED_FOLDER_PATTERN.search(f"{path}/")
                ):
                    if (folder_budget := folder_budget - 1) >= 0:
                        stack.append(info)
                    else:
                        entries.append({"path": path})
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _fetch_partition(
    folder: TaskFolder, tail: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        listing = batch.select(["path", "modified_at"])
        contents = []
        buffered_bytes = 0
        for end, (path, should_read) in enumerate(
            zip(batch["path"].to_pylist(), batch["wanted"].to_pylist()), 1
        ):
            contents.append(
                read_file_content(folder, path, tail) if should_read else None
            )
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes > _BYTES_PER_BATCH or end == len(batch):
                yield listing[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_file_content(
    folder: TaskFolder, path: str, tail: int | None = None
) -> bytes | None:
    """Return a file's content, or None if the file is missing or access is denied.

    Those two cases affect only the file's site. Other errors may be transient, so they fail the task attempt.
    """
    try:
        return folder.read(path, tail)
    except (FileNotFoundError, PermissionError):
        return None


def _write_partition(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[str]:
    for batch in batches:
        for file in batch.to_pylist():
            with folder.create(file["path"]) as stream:
                stream.write(file["content"])
            yield file["path"]


def _copy_partition(
    source: TaskFolder, folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[str]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with source.open(path) as input_stream, folder.create(
                path
            ) as output_stream:
                shutil.copyfileobj(input_stream, output_stream)
            yield path


def _archive_partition(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[str]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            folder.retire(path)
            yield path
