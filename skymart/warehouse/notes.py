"""Key-value store for warehouse metadata, such as the calendar or an in-progress operation."""

import json
from typing import Any

from pyspark.sql import SparkSession


class JsonStateStore:
    """A JSON key-value store in one directory, on any file system that Spark can write to.

    Each value is written to a temporary file and then renamed, so an interrupted write leaves
    either the old or the new value.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        path = self._hadoop.Path(folder)
        self._files = path.getFileSystem(hadoop_conf)
        self._renamer = self._hadoop.FileContext.getFileContext(
            path.toUri(), hadoop_conf
        )

    def read(self, key: str) -> Any:
        """Return the value stored under `key`, or None if it is missing."""
        path = self._path(key, "json")
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, key: str, value: Any) -> None:
        """Overwrite the value under `key`. Unchanged values are skipped, as renames are slow."""
        serialized = json.dumps(value)
        if json.dumps(self.read(key)) == serialized:
            return
        temp_path = self._path(key, "draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(serialized.encode())
        finally:
            stream.close()
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._renamer.rename(temp_path, self._path(key, "json"), options)

    def _path(self, key: str, extension: str):
        return self._hadoop.Path(f"{self._folder}/{key}.{extension}")
