"""List directories and manage small marker files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFiles:
    """Wrapper for the session's Hadoop file systems. Table data is only read and written by Spark jobs."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, so the catalog resolves it to the same location."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def matching(self, directory: str, pattern: str) -> list[str]:
        """List paths matching a glob pattern, relative to ``directory``. Empty if the directory is missing."""
        fs, hadoop_path = self._resolve(f"{escape_glob(directory)}/{pattern}")
        depth = pattern.count("/") + 1
        matches = [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def any_match(self, pattern: str) -> bool:
        fs, hadoop_path = self._resolve(pattern)
        return bool(fs.globStatus(hadoop_path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a staged file or directory to ``target``, which must not already exist."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}.")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories the caller created during this run."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small file to a temporary path, then rename it so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
