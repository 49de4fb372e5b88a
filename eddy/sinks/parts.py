"""A sink for a user's own file writer that keeps all files of a run or none.

The user's function gets the index of its partition, the partition's rows and a way to create
files. Its files wait in a folder of the run and move to their place when every task is done. A
task that fails removes what it wrote, and a run that fails removes all of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

WritePart = Callable[[int, Iterator[pa.RecordBatch], Callable[[str], BinaryIO]], None]


@dataclass
class _Written(WriterCommitMessage):
    folder: str
    names: list[str]


def _files(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class _PartWriter(DataSourceArrowWriter):
    def __init__(self, path: str, write_part: WritePart, replay: bool):
        self.path, self.write_part, self.replay = path, write_part, replay
        self.run = f"_run-{uuid.uuid4().hex}"
        self.moved: list[str] = []

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = _files(self.path)
        task, names = TaskContext.get(), []
        folder = f"{root}/{self.run}/{task.taskAttemptId()}"

        def create(name: str) -> BinaryIO:
            files.create_dir(f"{folder}/{name}".rpartition("/")[0])
            names.append(name)
            return files.open_output_stream(f"{folder}/{name}")

        try:
            self.write_part(task.partitionId(), iterator, create)
        except BaseException:
            if names:
                files.delete_dir(folder)
            raise
        return _Written(folder, names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = _files(self.path)
        for part in filter(None, messages):
            for name in part.names:
                files.create_dir(f"{root}/{name}".rpartition("/")[0])
                if files.get_file_info(f"{root}/{name}").type != fs.FileType.NotFound:
                    if self.replay:
                        continue
                    raise FileExistsError(f"{root}/{name}")
                files.move(f"{part.folder}/{name}", f"{root}/{name}")
                self.moved.append(f"{root}/{name}")
        self._remove_run()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _ = _files(self.path)
        for name in self.moved:
            files.delete_file(name)
        self._remove_run()

    def _remove_run(self) -> None:
        files, root = _files(self.path)
        if files.get_file_info(f"{root}/{self.run}").type != fs.FileType.NotFound:
            files.delete_dir(f"{root}/{self.run}")


def write_parts(df: DataFrame, path: str, write_part: WritePart, replay: bool = False) -> None:
    """Runs ``write_part(index, batches, create)`` for every partition of ``df``. ``create(name)``
    opens a new file below ``path``, a folder that all executors share; names must be new there,
    so let them hold the index. With ``replay`` a file that is there already stays: it is
    from an earlier try to write the same rows."""
    class Parts(DataSource):
        @classmethod
        def name(cls) -> str:
            return "user_parts"

        def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
            return _PartWriter(self.options["path"], write_part, replay)

    df.sparkSession.dataSource.register(Parts)
    df.write.format("user_parts").mode("append").save(path)
