"""Files that tasks write to and read from the shared folder, listed in a table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession


def full_address(spark: SparkSession, folder: str) -> str:
    """A folder with the store that Spark resolves it in: one without a scheme lies in Spark's default store."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _located(uri: str) -> tuple[FileSystem, str]:
    for name in ("s3a://", "s3n://"):  # Hadoop's names for what is s3 elsewhere
        uri = uri.replace(name, "s3://", 1) if uri.startswith(name) else uri
    return FileSystem.from_uri(uri)


@contextmanager
def new_part(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file of this task attempt.

    A repeated attempt writes another file. Only files whose names reach the
    table that the job writes count, and of each task that is one attempt's.
    """
    store, path = _located(folder)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def open_part(uri: str) -> NativeFile:
    store, path = _located(uri)
    return store.open_input_file(path)
