"""Versioned manifests that track which data folders make up an output.

Plain files are not transactional, so each output is first written to a new folder and only becomes
visible once a manifest referencing that folder is committed. A job that fails midway leaves the previous
snapshot readable, and nothing is ever overwritten or deleted. Assumes a single writer per output.
"""

import json
import uuid
from bisect import bisect_left
from itertools import count

from pyspark.sql import SparkSession


class Manifest:
    """A commit log of numbered JSON files in ``<root>/manifest``. The highest version is the current one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Make the path absolute, since the catalog would resolve a relative one against its own directory.
        self.root = (
            root.rstrip("/")
            if self._hadoop_path(root).isAbsolute()
            else self._qualified(root)
        )

    def read(self) -> dict:
        """Return the current manifest content, or an empty dict before the first commit."""
        version = self._last_number()
        if version == 0:
            return {}
        stream = self._files.open(self._path(f"manifest/{version:08d}.json"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def commit(self, content: dict) -> None:
        """Commit a new manifest version with a single rename."""
        temp_path = f"manifest/{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.rename(temp_path, f"manifest/{self._last_number() + 1:08d}.json")

    @staticmethod
    def new_folder() -> str:
        """Generate a unique data folder path, relative to the root so that outputs can be moved."""
        return f"data/{uuid.uuid4().hex}"

    def locate(self, folder: str) -> str:
        """Resolve a root-relative folder to its full path."""
        return f"{self.root}/{folder}"

    def holds(self, name: str) -> bool:
        """Return whether the given file or folder exists under the root."""
        return self._files.exists(self._path(name))

    def size(self, folder: str) -> int:
        """Return the total size of a folder in bytes."""
        return self._files.getContentSummary(self._path(folder)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file under the root. The destination must not exist."""
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(
                f"could not create {self.locate(new_name)}; is another job writing to it?"
            )

    def children(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._files.exists(path):
            return []
        statuses = self._files.listStatus(path)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def unused_folders(self) -> list[str]:
        """List orphaned data folders: superseded or incomplete writes not referenced by the current manifest.

        They are safe to delete once no job is writing to this output or reading an older snapshot of it.
        """
        manifest_json = json.dumps(self.read())
        return [
            self.locate(f"data/{name}")
            for name in self.children("data")
            if name not in manifest_json
        ]

    def _last_number(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing a long history."""

        def is_missing(version: int) -> bool:
            return not self.holds(f"manifest/{version:08d}.json")

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _qualified(self, root: str) -> str:
        return self._files.makeQualified(self._hadoop_path(root)).toString()

    def _path(self, relative_path: str):
        return self._hadoop_path(self.locate(relative_path))
