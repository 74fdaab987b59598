"""A commit log stored as small, versioned JSON records on the cluster's file system."""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

_RECORD_NAME_PATTERN = re.compile(r"(\d+)\.json")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits the same version first."""


def _hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, dir_path = _hadoop_path(spark, path)
    if not fs.exists(dir_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(dir_path))


class Journal:
    """A directory of atomically written commit records. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._known = 0

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest ``(version, record)``, or ``(0, None)`` if the journal is empty."""
        version = self._latest_number()
        if version == 0:
            return 0, None
        fs, record_path = _hadoop_path(self._spark, self._record_path(version))
        stream = fs.open(record_path)
        try:
            return version, json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, version: int, record: dict) -> None:
        """Commit ``record`` as ``version`` by writing a temporary file and renaming it."""
        fs, final_path = _hadoop_path(self._spark, self._record_path(version))
        _, temp_path = _hadoop_path(
            self._spark, f"{self._path}/draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._has(version) or not fs.rename(temp_path, final_path):
            raise ConcurrentWriteError(
                f"Another writer has committed record {version} of {self._path}."
            )

    def _latest_number(self) -> int:
        """Return the latest version, or 0 if the journal is empty.

        Long-running streams produce many records, so once a version is known, probe for newer ones instead of
        listing the directory again.
        """
        if self._known == 0:
            matches = map(
                _RECORD_NAME_PATTERN.fullmatch, list_folder(self._spark, self._path)
            )
            self._known = max((int(match[1]) for match in matches if match), default=0)
        while self._has(self._known + 1):
            self._known += 1
        return self._known

    def _has(self, version: int) -> bool:
        fs, record_path = _hadoop_path(self._spark, self._record_path(version))
        return fs.exists(record_path)

    def _record_path(self, version: int) -> str:
        return f"{self._path}/{version:08d}.json"
