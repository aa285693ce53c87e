"""Helpers for building small test tables. All data is synthetic."""

import json
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skymart import schemas
from skymart.functions.calendar import DEFAULT_CALENDAR
from skymart.functions.payload import FLAT_PATHS
from skymart.readings import get_dated_readings
from skymart.sources.inputs import InputTable


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch(text: str) -> int:
    return int(at(text).timestamp())


def make_reading(
    obs_id: int,
    city_id: int | None,
    event_time: str | None,
    load_time: str | None = None,
    **overrides,
) -> dict:
    """Build a silver row. `load_time` defaults to ten minutes after `event_time`."""
    created_on = at(load_time) if load_time else at(event_time) + timedelta(minutes=10)
    return {
        "obs_id": obs_id,
        "city_id": city_id,
        "dt": epoch(event_time) if event_time else None,
        "date_text": f"{at(event_time):%Y-%m-%d %H:%M:%S}" if event_time else None,
        "load_run_id": f"load {created_on:%Y-%m-%d %H:%M}",
        "created_on": created_on,
        "created_by": "tester",
        **overrides,
    }


def make_payload(row: Mapping) -> dict:
    """Build the nested API payload corresponding to a flattened silver row."""
    payload = {"dt": row["dt"], "cod": 200, "weather": row.get("weather")}
    for column, path in FLAT_PATHS.items():
        parent, _, leaf = path.rpartition(".")
        (payload.setdefault(parent, {}) if parent else payload)[leaf] = row.get(column)
    return payload


def bronze_row(row: Mapping) -> dict:
    return {**row, "result": make_payload(row)}


def make_response(
    response_id: int,
    city_id: int,
    request_time: str,
    status: int | None = 200,
    **overrides,
) -> dict:
    """Build a new request's first response. A 200 contains a reading at `request_time`."""
    body = {
        "id": city_id,
        "dt": epoch(request_time),
        "main": {"temp": overrides.get("temp", 280.0)},
    }
    return {
        "response_id": response_id,
        "request_id": response_id,
        "attempt": 1,
        "load_run_id": "poll",
        "city_id": city_id,
        "requested_at": at(request_time),
        "status": status,
        "body": json.dumps(body) if status == 200 else None,
        **overrides,
    }


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_silver_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.SILVER, rows)


def make_readings_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return get_dated_readings(make_silver_df(spark, rows), DEFAULT_CALENDAR)


def append_input_file(
    data_dir: Path | str, table: InputTable, rows: Iterable[Mapping]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(_to_arrow_table(table.schema, rows), file)


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return sort_nulls_first(zip(*(column.to_pylist() for column in table.columns)))


def as_pandas(rows: DataFrame) -> pd.DataFrame:
    """Like `toPandas`, but with timestamps in UTC regardless of the session time zone."""
    return rows.toArrow().to_pandas()


def files_of(rows: DataFrame) -> set[str]:
    """Return the data file paths backing `rows`. Rewrites produce new file names."""
    return set(values(rows.select("_metadata.file_path"), "file_path"))


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily zero-fill files so that reading them inside the block fails.

    Sizes and modification times are preserved. Contents are restored on exit, so the files
    must still exist.
    """
    paths = [Path(unquote(urlparse(file).path)) for file in files]
    backups = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}
    assert backups

    def overwrite_files(transform) -> None:
        for path, (content, mtime_ns) in backups.items():
            with path.open("r+b") as file:
                file.write(transform(content))
            os.utime(path, ns=(mtime_ns, mtime_ns))

    overwrite_files(lambda content: bytes(len(content)))
    yield
    overwrite_files(lambda content: content)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(rows: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(rows, column)]


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
