"""File system operations that Spark's readers and writers don't provide. Each deletes only files it created.

Functions that take a SparkSession use the Hadoop FileSystem API. The others use PyArrow, also work
on executors, and require fully qualified paths (see `qualify_path`).
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from pathlib import Path
from stat import S_ISDIR
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileState(NamedTuple):
    """File metadata available without opening the file. Timestamps are nanoseconds since the Unix epoch.

    Copying a file may preserve `modified_at` (mtime), whereas `changed_at` (ctime) reflects any change in storage.
    """

    path: str
    name: str
    length: int
    modified_at: int
    changed_at: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that must not exist yet, and return its qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_if_absent(spark: SparkSession, path: str, content: bytes = b"") -> bool:
    """Atomically create the file if it does not exist. Among concurrent writers, exactly one gets True.

    Requires a link or rename operation that never overwrites, as on local file systems, NFS and HDFS.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    temp_name = f"_draft-{uuid.uuid4().hex}"
    if file_system.getScheme() == "file":
        local_target = Path(file_system.makeQualified(target).toUri().getPath())
        local_target.parent.mkdir(parents=True, exist_ok=True)
        with open(
            temp_path := local_target.with_name(temp_name), "xb", buffering=0
        ) as stream:
            stream.write(content)
            os.fsync(stream.fileno())
        try:
            os.link(temp_path, local_target)
        except FileExistsError:
            return False
        finally:
            temp_path.unlink()
        return True

    temp_path = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), temp_name)
    stream = file_system.create(temp_path, False)
    stream.write(bytearray(content))
    stream.close()
    if not file_system.exists(target) and file_system.rename(temp_path, target):
        return True
    file_system.delete(temp_path, False)
    if not file_system.exists(target):
        raise OSError(f"{path} could not be created")
    return False


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def subfolders_holding(spark: SparkSession, folder: str, file_name: str) -> list[str]:
    """List the names of the immediate subdirectories of `folder` that contain `file_name`."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/*/{file_name}"
    )
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or ()
    ]


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the entries directly in `folder`, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    children = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [status.getPath().getName() for status in children]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat a path such as 'export [1].csv' literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@lru_cache
def _arrow_file_system(root_uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and root path, cached so that a task's thousands of files share one connection."""
    return FileSystem.from_uri(root_uri)


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    file_system, root = _arrow_file_system(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + uri_path


def get_file_state(path: str) -> FileState | None:
    """Return metadata for the file at `path`, or None if there is no such file."""
    file_system, fs_path = _resolve_arrow_path(path)
    if file_system.type_name == "local":
        return _get_local_state(path, fs_path)
    return _get_remote_state(path, file_system.get_file_info(fs_path))


def _get_local_state(path: str, fs_path: str) -> FileState | None:
    with suppress(FileNotFoundError, NotADirectoryError):
        if not S_ISDIR((status := os.stat(fs_path)).st_mode):
            return FileState(
                path,
                os.path.basename(fs_path),
                status.st_size,
                status.st_mtime_ns,
                status.st_ctime_ns,
            )
    return None


def _get_remote_state(path: str, info: FileInfo) -> FileState | None:
    return (
        FileState(
            path, info.base_name, info.size, info.mtime_ns or 0, info.mtime_ns or 0
        )
        if info.is_file
        else None
    )


def iter_files(path: str, recursive: bool = False) -> Iterator[FileState]:
    """Yield metadata for the file at `path`, or for each file in that directory, with subdirectories if `recursive`.

    Unlike Spark's file listing, this does not filter files by name or size.
    Only the .crc checksum files that Hadoop writes next to local files are skipped.
    """
    file_system, fs_path = _resolve_arrow_path(path)
    if (file_state := get_file_state(path)) is not None:
        yield file_state
    elif file_system.type_name != "local":
        children = file_system.get_file_info(
            FileSelector(fs_path, allow_not_found=True, recursive=recursive)
        )
        yield from filter(
            None,
            (
                _get_remote_state(path + child.path.removeprefix(fs_path), child)
                for child in children
            ),
        )
    elif os.path.isdir(fs_path):
        for child in os.scandir(fs_path):
            crc_match = re.fullmatch(r"\.(.+)\.crc", child.name, re.DOTALL)
            if recursive and child.is_dir():
                yield from iter_files(f"{path}/{child.name}", recursive)
            elif not (crc_match and os.path.exists(f"{fs_path}/{crc_match[1]}")):
                yield from filter(
                    None, [_get_local_state(f"{path}/{child.name}", child.path)]
                )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_arrow_path(path)
    return file_system.open_input_file(fs_path)


def open_direct_output(path: str) -> pa.NativeFile:
    """Open a non-atomic output stream to `path`. Use only in directories with no concurrent readers."""
    file_system, fs_path = _resolve_arrow_path(path)
    return file_system.open_output_stream(fs_path, compression=None)


@contextmanager
def open_atomic_output(path: str, drafts: str | None = None) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is moved to `path` once the write completes.

    A failed task leaves the temporary file, prefixed '_draft', next to `path` or in the `drafts` directory.
    """
    file_system, fs_path = _resolve_arrow_path(path)
    temp_dir = _resolve_arrow_path(drafts)[1] if drafts else fs_path.rpartition("/")[0]
    temp_path = f"{temp_dir}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)
