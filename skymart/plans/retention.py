"""Retention: move old silver readings to an archive table that still feeds the fact tables."""

import math
from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import SILVER

ARCHIVE = replace(SILVER, layer="archive")

_PENDING_ARCHIVE_KEY = "archive.moving"


def archive_before(warehouse: Warehouse, cutoff: datetime) -> None:
    """Archive silver rows observed before `cutoff`, unchanged. Rows with a null `dt` stay.

    Rows are archived before they are deleted, and only missing occurrences are appended, so an
    interrupted run is safe to retry. `resume_archive` performs that retry.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cut-off needs a time zone")
    silver = warehouse.table(SILVER)
    archive = warehouse.table(ARCHIVE)
    is_old = F.col("dt") < math.ceil(cutoff.timestamp())
    days = silver.partitions_of(silver.read().filter(is_old))
    if days:
        warehouse.notes.write(_PENDING_ARCHIVE_KEY, cutoff.isoformat())
        rows = silver.read(days)
        archive.add_columns({field.name: field.dataType for field in rows.schema})
        if archive.partitions(days):
            archive.append(
                rows.filter(is_old).exceptAll(archive.read(days).select(*rows.columns))
            )
        else:
            archive.append(rows.filter(is_old), clustered=True)
        silver.rewrite(
            rows.filter(~is_old | F.col("dt").isNull()), days, clustered=True
        )
    warehouse.notes.write(_PENDING_ARCHIVE_KEY, None)


def resume_archive(warehouse: Warehouse) -> None:
    """Complete an interrupted archive run, which may have left rows in both tables."""
    if cutoff := warehouse.notes.read(_PENDING_ARCHIVE_KEY):
        archive_before(warehouse, datetime.fromisoformat(cutoff))


def read_full_history(
    warehouse: Warehouse, partitions: Collection[str] | None = None
) -> DataFrame:
    """Return the union of silver and its archive, optionally limited to `partitions`."""
    rows = warehouse.table(SILVER).read(partitions)
    archive = warehouse.table(ARCHIVE)
    if archive.is_empty():
        return rows
    return rows.unionByName(archive.read(partitions), allowMissingColumns=True)
