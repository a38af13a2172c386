"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_PARALLEL_MOVES = 8


class Location:
    """A file or directory accessed through Spark's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(sc._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._sequence = getattr(sc._jvm, "scala.Predef").genericWrapArray
        self._files = self._new_path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self._text = self._files.makeQualified(self._new_path(path)).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str | int) -> Location:
        return self._at(f"{self._text}/{name}".rstrip("/"))

    def _at(self, path: str) -> Location:
        location = copy.copy(self)
        location._text = path
        return location

    def _path(self) -> Any:
        return self._new_path(self._text)

    def exists(self) -> bool:
        return self._files.exists(self._path())

    def is_file(self) -> bool:
        return self._files.isFile(self._path())

    def has_entries(self) -> bool:
        return self._files.listStatusIterator(self._path()).hasNext()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path()).getLength()

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths under this directory that match a glob."""
        matches = self._paths_of(self._files.globStatus((self / pattern)._path()))
        # Fetch all paths as a single string, since each Py4J call is slow.
        paths = self._sequence(matches).mkString("\n").split("\n") if matches else []
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def numbers(self, prefix: str = "") -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix)) for name in self.find(f"{prefix}[0-9]*")
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path())

    def move_to(self, target: Location) -> None:
        """Rename to a path that must not exist yet."""
        destination = target._path()
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._path(), destination
        ):
            raise OSError(
                f"cannot move {self} to {target}; is a second writer at work?"
            )

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a unique, hidden staging path under this directory. Anything left there is deleted on exit."""
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._files.delete(staging_path._path(), True)

    def read_json(self) -> Any:
        stream = self._files.open(self._path())
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically create this file with ``value`` serialized as JSON."""
        with self._at(self._text.rpartition("/")[0]).draft() as staging_path:
            stream = self._files.create(staging_path._path())
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()
            staging_path.move_to(self)

    def remember(self, compute_value: Callable[[], Any]) -> Any:
        """Return this file's value, computing and persisting it if absent so it is stable across restarts."""
        if not self.exists():
            self.write_json(compute_value())
        return self.read_json()


def make_dirs(directories: Iterable[Location], pattern: str) -> list[int]:
    """Create missing directories in parallel and return each directory's count of entries matching a glob."""

    def ensure_dir_and_count(directory: Location) -> int:
        if directory.exists():
            return len(directory.find(pattern))
        directory.make_folder()
        return 0

    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        return list(pool.map(ensure_dir_and_count, directories))


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Rename each source to its target in parallel, since each rename is a round trip to storage."""
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(lambda move: move[0].move_to(move[1]), moves))
