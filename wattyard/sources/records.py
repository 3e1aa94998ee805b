"""Numbered write-once JSON records, such as manifests and log entries, stored with the data."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

Record = dict[str, Any]

_FILE_NAME = "record.json"


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's immediate subfolders without listing their contents."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


class RecordLog:
    """An append-only log, numbered consecutively from 1, on any file system Spark supports.

    If concurrent writers create the same record, exactly one succeeds, provided that the file
    system renames folders atomically, as HDFS and POSIX file systems do.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._files = self._folder.getFileSystem(sc._jsc.hadoopConfiguration())

    def has(self, number: int) -> bool:
        return self._files.exists(self._entry(number))

    def last_number(self) -> int:
        """Return the latest record number, or 0. Uses binary search because logs grow long."""
        low, high = 0, 1
        while self.has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(mid) else (low, mid)
        return low

    def read(self, number: int) -> Record:
        stream = self._files.open(self._path(self._entry(number), _FILE_NAME))
        try:
            return json.loads(
                bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
            )
        finally:
            stream.close()

    def create(self, number: int, record: Record) -> bool:
        """Atomically write ``record`` as entry ``number``. Return False if it already exists."""
        if self.has(number):
            return False
        temp_name = f"_draft-{uuid.uuid4().hex}"
        temp_path = self._path(self._folder, temp_name)
        entry_path = self._entry(number)
        stream = self._files.create(self._path(temp_path, _FILE_NAME))
        try:
            stream.write(json.dumps(record, ensure_ascii=False, indent=1).encode())
        finally:
            stream.close()
        # If another writer created the entry, the rename fails or nests the temp folder inside it.
        renamed = self._files.rename(temp_path, entry_path)
        return renamed and not self._files.exists(self._path(entry_path, temp_name))

    def _entry(self, number: int) -> Any:
        return self._path(self._folder, f"{number:010d}")
