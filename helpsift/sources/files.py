"""Hadoop file system utilities for records, marker files and single-file outputs."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a directory path."""
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def mounted_folder(spark: SparkSession, folder: str) -> str | None:
    """Return a directory's local path, or None if it is not on a locally mounted file system."""
    uri = _file_system(spark, folder).makeQualified(_hadoop_path(spark, folder)).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    statuses = _file_system(spark, pattern).globStatus(_hadoop_path(spark, pattern))
    return sorted(status.getPath().toString() for status in statuses or [])


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first file found at or under a path or glob pattern, skipping hidden entries that Spark ignores."""
    file_system = _file_system(spark, pattern)

    def walk_files(statuses) -> Iterator[str]:
        for status in statuses:
            if status.isFile():
                yield status.getPath().toString()
            else:
                entries = file_system.listStatus(status.getPath())
                yield from walk_files(
                    entry
                    for entry in entries
                    if not entry.getPath().getName().startswith(("_", "."))
                )

    return next(
        walk_files(file_system.globStatus(_hadoop_path(spark, pattern)) or []), None
    )


def get_path_version(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the total size and latest modification time of paths matching a glob pattern, for change detection."""
    file_system = _file_system(spark, pattern)
    statuses = file_system.globStatus(_hadoop_path(spark, pattern)) or []
    return {
        "bytes": sum(
            file_system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        ),
        "modified": max(
            (status.getModificationTime() for status in statuses), default=0
        ),
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    with closing(_file_system(spark, path).open(_hadoop_path(spark, path))) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see a partial write."""
    with staging_folder(spark, path) as staging_dir:
        staged_path = join_path(staging_dir, "draft")
        with closing(
            _file_system(spark, staged_path).create(_hadoop_path(spark, staged_path))
        ) as stream:
            stream.write(bytearray(text.encode("utf-8")))
        commit_file(spark, staged_path, path)


def concatenate(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate files from one directory into a new file in the same directory.

    HDFS does this by relinking blocks, without copying data. File systems without native concat
    support fall back to a buffered copy.
    """
    file_system = _file_system(spark, target)
    target_path = _hadoop_path(spark, target)
    sources = [
        source
        for source in (_hadoop_path(spark, part) for part in parts)
        if file_system.getLength(source)
    ]
    use_native_concat = bool(sources) and _can_concatenate(file_system, target_path)
    with closing(file_system.create(target_path, False)) as output:
        for source in [] if use_native_concat else sources:
            with closing(file_system.open(source)) as stream:
                stream.transferTo(output)
    if use_native_concat:
        file_system.concat(
            target_path, _to_java_array(spark, _hadoop_fs_package(spark).Path, sources)
        )


def commit_file(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file to its final path, overwriting any existing file."""
    file_system = _file_system(spark, path)
    source = _hadoop_path(spark, draft)
    target = _hadoop_path(spark, path)
    if file_system.exists(target):
        rename_options = _hadoop_fs_package(spark).Options.Rename
        context = _hadoop_fs_package(spark).FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(
            source,
            target,
            _to_java_array(spark, rename_options, [rename_options.OVERWRITE]),
        )
    elif not file_system.rename(source, target):
        raise OSError(f"could not create {path}")


class ManagedFolder:
    """A new, uniquely named directory. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._folder = _file_system(spark, self.path), _hadoop_path(
            spark, self.path
        )
        self._file_system.mkdirs(self._folder)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._folder, True)


@contextmanager
def staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden directory next to ``path`` for staging a file before commit, and delete it on exit."""
    folder = ManagedFolder(spark, posixpath.dirname(path), "_staging")
    try:
        yield folder.path
    finally:
        folder.remove()


def _hadoop_fs_package(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop.fs


def _hadoop_path(spark: SparkSession, path: str):
    return _hadoop_fs_package(spark).Path(path)


def _file_system(spark: SparkSession, path: str):
    file_system = _hadoop_path(spark, path).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    # Use the raw local file system to avoid writing checksum files next to the output.
    return (
        file_system.getRawFileSystem()
        if file_system.getUri().getScheme() == "file"
        else file_system
    )


def _can_concatenate(file_system, path) -> bool:
    return file_system.hasPathCapability(path, "fs.capability.paths.concat")


def _to_java_array(spark: SparkSession, java_class, items: Sequence):
    array = spark.sparkContext._gateway.new_array(java_class, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array
