"""Track which downstream load has claimed each upstream load.

A claim takes effect only once the claiming load has completed, so work claimed by a failed load
remains pending. The claims table also indexes the loads in each file, so each file is scanned
only once to find pending work, and unchanged partitions need only a file listing.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skymart.schemas import STRING, struct_of
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.files import file_columns, filter_by_files, list_files
from skymart.warehouse.layout import CORE, SINGLE_PARTITION, LOAD_LOG
from skymart.warehouse.run_log import COMPLETED, new_run_id
from skymart.warehouse.tables import TableSpec

_CONTENT_COLUMNS = ["file", "file_name", "load_run_id", "part"]

LOAD_CLAIMS = TableSpec(
    CORE,
    "handovers",
    struct_of(
        source=STRING, **dict.fromkeys(_CONTENT_COLUMNS, STRING), taken_by=STRING
    ),
    SINGLE_PARTITION,
)


class Backlog:
    """The loads in the table defined by `spec` that the downstream layer has not yet processed.

    A logged load is written in one operation, so it is claimed as a whole. If given, `external_df`
    is read instead of the table and claimed file by file, because more files from the same load
    may still arrive. If it is not a direct file scan, all of its rows are treated as pending.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        external_df: DataFrame | None = None,
    ):
        self.warehouse = warehouse
        self.table = warehouse.table(spec)
        self.rows = (
            self.table.read()
            if external_df is None
            else self.table.with_partition(external_df)
        )
        self._keys = ["load_run_id", "part"] + ([] if external_df is None else ["file"])
        self._has_files = _is_file_scan(self.rows)
        placeholder_cols = [
            F.lit(new_run_id()).alias(name) for name in ("file", "file_name")
        ]
        partition_col = F.col(spec.partitioning.column).alias("part")
        self._origin = [
            *(file_columns() if self._has_files else placeholder_cols),
            partition_col,
        ]

    def contents(self) -> DataFrame:
        """Return one row per `file`, load and partition (`part`); `is_new` flags unindexed files."""
        if not self._has_files or self.warehouse.table(LOAD_CLAIMS).is_empty():
            return self._scanned(self.rows)
        files = list_files(self.rows)
        file_index = self._entries().select(*_CONTENT_COLUMNS).distinct()
        new_rows = filter_by_files(
            self.rows, files.join(file_index, "file", "left_anti")
        )
        indexed = file_index.join(files.select("file"), "file").withColumn(
            "is_new", F.lit(False)
        )
        return indexed.unionByName(self._scanned(new_rows))

    def pending(self) -> DataFrame:
        """Return the entries in `contents` that no completed load has claimed."""
        return self._with_status().filter("is_pending")

    def claim(self, run_id: str, *, per_partition: bool = False) -> list[str]:
        """Claim all pending work for the load `run_id` and return the claimed partitions, sorted.

        With `per_partition`, each partition is assigned to a separate load, `<run_id>-<partition>`.
        """
        claim_run_id = (
            F.concat_ws("-", F.lit(run_id), "part") if per_partition else F.lit(run_id)
        )
        claimed_by = F.when(F.col("is_pending"), claim_run_id)
        claim_columns = {"source": F.lit(self.table.spec.name), "taken_by": claimed_by}
        entries = (
            self._with_status()
            .filter("is_pending OR is_new")
            .withColumns(claim_columns)
        )
        observation = Observation()
        partitions = F.collect_set(F.when(F.col("is_pending"), F.col("part")))
        self.warehouse.table(LOAD_CLAIMS).append(
            entries.observe(observation, partitions.alias("parts"))
        )
        return sorted(observation.get.get("parts", []))

    def claimed_rows(self, run_id: str, partitions: Sequence[str]) -> DataFrame:
        """Return the rows in the given partitions that were claimed under `run_id`."""
        claims = self._claims(run_id).filter(F.col("part").isin(*partitions))
        df = self.rows.filter(
            F.col(self.table.spec.partitioning.column).isin(*partitions)
        )
        if self._has_files:
            df = filter_by_files(df, claims)
        claimed_df = df.select("*", *self._origin).join(claims, self._keys, "left_semi")
        return claimed_df.select(*self.rows.columns)

    def earlier_takers(self, run_id: str) -> DataFrame:
        """Return log entries of completed loads that share an upstream load with `run_id`."""
        related_claims = self._entries().join(
            self._claims(run_id), "load_run_id", "left_semi"
        )
        return self._completed().join(related_claims, "taken_by", "left_semi")

    def _scanned(self, df: DataFrame) -> DataFrame:
        return df.select(
            "load_run_id", *self._origin, F.lit(True).alias("is_new")
        ).distinct()

    def _with_status(self) -> DataFrame:
        completed_claims = self._entries().join(
            self._completed(), "taken_by", "left_semi"
        )
        processed_keys = (
            completed_claims.select(*self._keys)
            .distinct()
            .withColumn("is_pending", F.lit(False))
        )
        return (
            self.contents()
            .join(processed_keys, self._keys, "left")
            .fillna({"is_pending": True})
        )

    def _completed(self) -> DataFrame:
        log = self.warehouse.read(LOAD_LOG).withColumnRenamed("id", "taken_by")
        return log.filter(F.col("status") == COMPLETED)

    def _entries(self) -> DataFrame:
        return self.warehouse.read(LOAD_CLAIMS).filter(
            F.col("source") == self.table.spec.name
        )

    def _claims(self, run_id: str) -> DataFrame:
        return self._entries().filter(F.col("taken_by").startswith(run_id))


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether `df` exposes source file metadata, which is lost after a union or aggregate."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return bool(df.inputFiles())
