"""Helpers for listing and filtering a DataFrame's source files."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def file_columns() -> list[Column]:
    """Return the source `file` key (path, size and modification time) and `file_name` columns."""
    modified_at = F.unix_micros("_metadata.file_modification_time")
    file_key = F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_at
    )
    return [file_key.alias("file"), F.col("_metadata.file_name")]


def list_files(df: DataFrame) -> DataFrame | None:
    """Return the `file_columns` of each source file of `df` without opening the files.

    Returns None if `df` is not backed by files.
    """
    # Spark lists files as URIs but reads paths as glob patterns, so decode and escape them.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    if not paths:
        return None
    files_df = df.sparkSession.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.select(*file_columns())


def filter_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter `df` to the files whose `file_name` is in `files_df`. Other files are not opened."""
    file_names = [name for (name,) in files_df.select("file_name").distinct().collect()]
    return df.filter(F.col("_metadata.file_name").isin(file_names))
