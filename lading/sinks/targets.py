"""Saving a result to a caller's own kind of target, wholly or not at all."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from lading.session import ship_package


class Target(ABC):
    """Where rows go.  ``stage`` runs in the writers, the other two where the job is driven.

    ``run`` is a name that no other run has."""

    @abstractmethod
    def stage(self, run: str, batches: Iterator[pa.RecordBatch]) -> str:
        """Take one writer's rows without showing them and return what names them.

        A writer may break off and be started again; only what a successful start returned
        is published."""

    @abstractmethod
    def publish(self, staged: list[str]) -> None:
        """Show the rows of all writers at once."""

    @abstractmethod
    def discard(self, run: str) -> None:
        """Clear what the writers of a failed run have taken, whole or in part."""


@dataclass
class Staged(WriterCommitMessage):
    name: str


class TargetWriter(DataSourceArrowWriter):
    def __init__(self, target: Target):
        self._target, self._run = target, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Staged:
        return Staged(self._target.stage(self._run, iterator))

    def commit(self, messages: list[Staged | None]) -> None:
        self._target.publish([m.name for m in messages if m])

    def abort(self, messages: list[Staged | None]) -> None:
        self._target.discard(self._run)


def save_to_target(df: DataFrame, target: Target, writers: int = 5) -> None:
    """Save ``df`` through at most ``writers`` writers at once; readers see all rows or none.

    If a writer fails for good, the error is raised and the target is as it was before."""
    ship_package(df.sparkSession)

    class Custom(DataSource):
        @classmethod
        def name(cls) -> str:
            return "lading_target"

        def writer(self, schema, overwrite: bool) -> TargetWriter:
            return TargetWriter(target)

    df.sparkSession.dataSource.register(Custom)
    df.repartition(writers).write.format("lading_target").mode("append").save()


class ListedFiles(Target):
    """A folder of Parquet files of which only those in its lists of published files count.

    A list gets its name when it is complete, so all files of a run show at once.  ``folder`` is
    a path or URI that all machines can reach."""

    def __init__(self, folder: str):
        self._folder = folder

    def _open(self) -> tuple[fs.FileSystem, str]:
        files, path = fs.FileSystem.from_uri(self._folder)
        files.create_dir(path)
        return files, path

    def stage(self, run: str, batches: Iterator[pa.RecordBatch]) -> str:
        files, folder = self._open()
        name, first = f"{run}-{uuid.uuid4().hex}.parquet", next(batches, None)
        if first is None:
            return ""
        with pq.ParquetWriter(f"{folder}/{name}", first.schema, filesystem=files) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
        return name

    def publish(self, staged: list[str]) -> None:
        files, folder = self._open()
        path = f"{folder}/{uuid.uuid4().hex}"
        with files.open_output_stream(path + ".new") as out:
            out.write("\n".join(filter(None, staged)).encode())
        files.move(path + ".new", path + ".list")

    def discard(self, run: str) -> None:
        files, folder = self._open()
        for found in files.get_file_info(fs.FileSelector(folder)):
            if found.base_name.startswith(run):
                files.delete_file(found.path)

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """The published rows."""
        files, folder = self._open()
        lists = [f.path for f in files.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".list")]
        names = [name for path in lists for name in files.open_input_stream(path).read().decode().split()]
        if not names:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self._folder}/{name}" for name in names])
