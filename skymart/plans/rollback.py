"""Roll back rows written by incomplete loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.handovers import Backlog
from skymart.warehouse.layout import QUARANTINE
from skymart.warehouse.run_log import COMPLETED
from skymart.warehouse.tables import Table, TableSpec


def get_rollback_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the quarantine table for rows rolled back from the table defined by `spec`."""
    quarantine = warehouse.table(
        TableSpec(QUARANTINE, f"rolled_back_{spec.name}", spec.schema)
    )
    quarantine.add_columns(
        {field.name: field.dataType for field in warehouse.read(spec).schema}
    )
    return quarantine


def roll_back(warehouse: Warehouse, spec: TableSpec, log: DataFrame) -> None:
    """Quarantine the rows of every load whose status in `log` is not completed.

    Unlogged loads are kept. Only affected partitions are rewritten, and rows are quarantined
    before they are deleted, so an interrupted rollback is safe to retry.
    """
    table = warehouse.table(spec)
    incomplete = log.filter(F.col("status") != COMPLETED).select(
        F.col("id").alias("load_run_id")
    )
    affected = (
        Backlog(warehouse, spec).contents().join(incomplete.distinct(), "load_run_id")
    )
    partitions = [row.part for row in affected.select("part").distinct().collect()]
    if not partitions:
        return
    rows = table.read(partitions)
    rolled_back = rows.join(incomplete, "load_run_id", "left_semi")
    get_rollback_table(warehouse, spec).append_unseen(
        rolled_back, ["load_run_id", "obs_id"]
    )
    table.rewrite(
        rows.join(incomplete, "load_run_id", "left_anti"), partitions, clustered=True
    )


def summarise_rollbacks_by_city(
    retained: DataFrame, rolled_back: DataFrame
) -> DataFrame:
    """Summarise the impact of rollbacks per city from the retained and rolled-back silver rows."""
    rows = retained.select("city_id", "created_on").unionByName(
        rolled_back.select("city_id", "load_run_id"), allowMissingColumns=True
    )
    return rows.groupBy("city_id").agg(
        F.count("*").alias("rows_before"),
        F.count("created_on").alias("rows_after"),
        F.count_distinct("load_run_id").alias("loads_removed"),
        F.max("created_on").alias("last_loaded"),
    )
