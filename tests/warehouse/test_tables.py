import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skymart.schemas import DOUBLE, LONG, STRING, struct_of
from skymart.scratch import has_files
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.compaction import compact, count_rows_per_file
from skymart.warehouse.tables import Partitioning, TableSpec, WriteMetrics
from tests.rows import files_of, make_df, collect_sorted_tuples, values

NOTES = TableSpec(
    "core",
    "notes",
    struct_of(id=LONG, note=STRING, day=STRING),
    Partitioning("day"),
    time="timestamp_micros(id)",
)
FIRST_ROWS = [(1, "a", "mon"), (2, "b", "tue"), (3, "c", "wed")]


@pytest.fixture
def notes(spark, warehouse):
    return warehouse.adopt(NOTES, make_df(spark, NOTES.schema, FIRST_ROWS))


def test_append_matches_columns_by_name_and_fills_missing_with_null(spark, notes):
    metrics = notes.append(
        make_df(spark, "day string, extra int, id long", [("mon", 0, 4)])
    )
    assert metrics == WriteMetrics(
        rows=1, first_time=4, last_time=4, partitions=["mon"]
    )
    assert collect_sorted_tuples(notes.read()) == [*FIRST_ROWS, (4, None, "mon")]


def test_append_unseen_is_idempotent(spark, notes):
    batch_df = make_df(
        spark, NOTES.schema, [(1, "again", "mon"), (4, "d", "mon"), (4, "d", "mon")]
    )
    assert [notes.append_unseen(batch_df, ["id"]).rows for _ in range(2)] == [2, 0]
    assert values(notes.read(), "note") == ["a", "b", "c", "d", "d"]


def test_replace_accepts_query_that_reads_target_table(notes):
    notes.replace(notes.read().filter("id > 1").withColumn("note", F.upper("note")))
    assert collect_sorted_tuples(notes.read()) == [(2, "B", "tue"), (3, "C", "wed")]
    assert notes.partitions() == ["tue", "wed"]


def test_replace_preserves_files_in_other_partitions(spark, notes):
    files_before = files_of(notes.read(["wed"]))
    notes.replace(make_df(spark, NOTES.schema, [(9, "z", "mon")]), ["mon", "tue"])
    assert collect_sorted_tuples(notes.read()) == [(3, "c", "wed"), (9, "z", "mon")]
    assert files_of(notes.read(["wed"])) == files_before


def test_failed_replace_preserves_existing_rows(notes):
    failing_col = F.when(F.col("id") == 2, F.raise_error("halfway"))
    with pytest.raises(Exception, match="halfway"):
        notes.replace(notes.read().withColumn("note", failing_col))
    assert collect_sorted_tuples(notes.read()) == FIRST_ROWS


@pytest.mark.parametrize("name", [None, "new_catalog"])
def test_task_files_from_killed_append_are_not_committed(spark, warehouse, notes, name):
    ddl = spark.sql(f"SHOW CREATE TABLE {notes.name}").first()[0]
    for attempt_id in ("0", re.search(r"attempt\.id' = '(\d+)'", ddl)[1]):
        task_dir = warehouse.path(
            "core/notes.parquet/_temporary", attempt_id, "task_1_0001_m_000000"
        )
        make_df(spark, NOTES.schema, [(8, "killed", "mon")]).write.partitionBy(
            "day"
        ).parquet(task_dir)
    reopened_table = Warehouse(spark, warehouse.location, name=name).table(NOTES)
    reopened_table.append(make_df(spark, NOTES.schema, [(9, "next", "mon")]))
    assert values(reopened_table.read(), "id") == [1, 2, 3, 9]


def test_compaction_only_rewrites_partitions_with_too_many_files(spark, notes):
    for note_id, day in ((4, "mon"), (5, "mon"), (6, "tue")):
        notes.append(make_df(spark, NOTES.schema, [(note_id, "more", day)]))
    rows = collect_sorted_tuples(notes.read())
    files_before = files_of(notes.read(["tue", "wed"]))
    assert values(compact(notes, spare_files=1).filter("compacted"), "part") == ["mon"]
    assert len(files_of(notes.read(["mon"]))) == 1
    assert (
        collect_sorted_tuples(notes.read()) == rows
        and files_of(notes.read(["tue", "wed"])) == files_before
    )


def test_compaction_minimizes_file_count_and_is_idempotent(spark, notes):
    for _ in range(4):
        notes.append(
            make_df(spark, NOTES.schema, [(7, "copy", "mon"), (7, "copy", "tue")])
        )
    rows = collect_sorted_tuples(notes.read())
    assert collect_sorted_tuples(compact(notes, 2)) == [
        ("mon", 5, True),
        ("tue", 5, True),
        ("wed", 1, False),
    ]
    files = files_of(notes.read())
    assert len(files) == 3 + 3 + 1 and collect_sorted_tuples(notes.read()) == rows
    assert (
        not any(values(compact(notes, 2), "compacted"))
        and files_of(notes.read()) == files
    )


@pytest.mark.parametrize(("table_format", "shuffles"), [("parquet", 1), ("orc", 2)])
def test_compaction_fills_files_to_row_limit_with_expected_shuffle_count(
    spark, tmp_path, written_plans, table_format, shuffles
):
    table = Warehouse(spark, str(tmp_path), table_format=table_format).table(NOTES)
    table.append(
        spark.range(35, numPartitions=5).withColumn("day", F.lit("mon")), clustered=True
    )
    compact(table, 10)
    rewrite_plans = "".join(written_plans[-2:])
    # Exclude the shuffle by `part`: it shuffles the file listing, not the table's rows.
    assert (
        len(re.findall(r"\bExchange (?!hashpartitioning\(part#)", rewrite_plans))
        == shuffles
    )
    assert values(table.read(), "id") == list(range(35))
    assert values(count_rows_per_file(table), "rows") == [5, 10, 10, 10]


@pytest.mark.parametrize("in_a_new_session", [False, True])
def test_rewrite_interrupted_between_delete_and_move_loses_no_rows(
    spark, warehouse, notes, monkeypatch, in_a_new_session
):
    def clear_partition_and_fail(*_, **__):
        notes._clear("mon")
        raise OSError("stopped on purpose")

    monkeypatch.setattr(notes, "replace", clear_partition_and_fail)
    with pytest.raises(OSError, match="on purpose"):
        notes.rewrite(
            notes.read(["mon"]).withColumn("note", F.lit("new")), ["mon", "tue"]
        )
    if in_a_new_session:
        warehouse = Warehouse(spark, warehouse.location, name="after_the_stop")
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [
        (1, "new", "mon"),
        (3, "c", "wed"),
    ]


def test_successful_rewrite_cleans_up_staging_files(spark, warehouse, notes):
    notes.rewrite(notes.read().filter("id > 1"))
    assert values(notes.read(), "id") == [2, 3] and not has_files(
        spark, warehouse.path("staging")
    )


def test_adopt_splits_many_input_files_into_small_tasks(
    spark, warehouse, setting, tmp_path
):
    source_dir = str(tmp_path / "old notes")
    split_size_key = "spark.sql.files.maxPartitionBytes"
    spark.range(12, numPartitions=12).withColumn("day", F.lit("mon")).write.parquet(
        source_dir
    )
    # With an open cost of 8 MB each, all files would fit in a single 1 GB input partition.
    setting("spark.sql.files.openCostInBytes", "8m")
    setting("spark.sql.files.minPartitionNum", "1")
    setting(split_size_key, "1g")
    table = warehouse.adopt(NOTES, spark.read.parquet(source_dir))
    assert values(count_rows_per_file(table), "rows") == [4, 4, 4]
    assert spark.conf.get(split_size_key) == "1g"


def test_add_columns_is_idempotent_and_does_not_rewrite_files(notes):
    files_before = notes.read().inputFiles()
    notes.add_columns({"weight": DOUBLE})
    notes.add_columns({"weight": DOUBLE})
    assert values(notes.read(), "weight") == [None] * 3
    assert sorted(notes.read().inputFiles()) == sorted(files_before)


def test_new_catalog_recovers_rows_and_added_columns_from_files(
    spark, warehouse, notes
):
    notes.add_columns({"weight": DOUBLE})
    notes.replace(notes.read(["tue"]).withColumn("weight", F.lit(0.5)), ["mon", "tue"])
    reopened = Warehouse(spark, warehouse.location, name="reopened")
    assert collect_sorted_tuples(reopened.read(NOTES), "id", "weight") == [
        (2, 0.5),
        (3, None),
    ]


def test_adopt_is_idempotent_and_rejects_different_rows(spark, warehouse, notes):
    notes.replace(notes.read().filter("id > 1"))
    reopened = Warehouse(spark, warehouse.location, name="adopting_again")
    reopened.adopt(NOTES, make_df(spark, NOTES.schema, FIRST_ROWS[::-1]))
    for different_rows in ([(9, "z", "sun")], FIRST_ROWS * 2, []):
        with pytest.raises(ValueError, match="other rows"):
            reopened.adopt(NOTES, make_df(spark, NOTES.schema, different_rows))
    assert collect_sorted_tuples(notes.read()) == FIRST_ROWS[1:]


def test_adopt_rejects_source_with_newly_appended_rows(spark, warehouse, tmp_path):
    source_dir = str(tmp_path / "old notes")
    make_df(spark, NOTES.schema, FIRST_ROWS).write.parquet(source_dir)
    for _ in range(3):
        assert (
            collect_sorted_tuples(
                warehouse.adopt(NOTES, spark.read.parquet(source_dir)).read()
            )
            == FIRST_ROWS
        )
    make_df(spark, NOTES.schema, FIRST_ROWS[:1]).write.parquet(
        source_dir, mode="append"
    )
    with pytest.raises(ValueError, match="other rows"):
        warehouse.adopt(NOTES, spark.read.parquet(source_dir))


@pytest.mark.parametrize("in_a_new_session", [False, True])
def test_reset_namespace_empties_all_tables_in_layer(
    spark, warehouse, in_a_new_session
):
    specs = [replace(NOTES, layer="dim"), TableSpec("dim", "flat", NOTES.schema)]
    for spec in specs:
        warehouse.adopt(spec, make_df(spark, NOTES.schema, FIRST_ROWS))
    warehouse.reset_namespace("dim")
    if in_a_new_session:
        warehouse = Warehouse(spark, warehouse.location, name="after_the_reset")
    for spec in specs:
        assert collect_sorted_tuples(warehouse.read(spec)) == []
        warehouse.adopt(spec, make_df(spark, NOTES.schema, FIRST_ROWS[:1]))
        assert (
            collect_sorted_tuples(Warehouse(spark, warehouse.location).read(spec))
            == FIRST_ROWS[:1]
        )


def test_warehouse_persists_table_format(spark, tmp_path):
    orc_warehouse = Warehouse(spark, str(tmp_path), table_format="orc")
    orc_warehouse.adopt(NOTES, make_df(spark, NOTES.schema, FIRST_ROWS))
    table = Warehouse(spark, str(tmp_path), name="still_orc").table(NOTES)
    assert (
        table.catalog_format() == "orc"
        and collect_sorted_tuples(table.read()) == FIRST_ROWS
    )
    assert all(file.endswith(".orc") for file in files_of(table.read()))
    with pytest.raises(ValueError, match="format"):
        Warehouse(spark, str(tmp_path), table_format="parquet")


def test_reset_namespace_drops_only_its_own_tables(spark, warehouse, notes):
    fact_table = warehouse.table(replace(NOTES, layer="fact"))
    warehouse.reset_namespace("fact")
    assert not spark.catalog.tableExists(fact_table.name)
    assert spark.catalog.databaseExists(f"{warehouse.name}_fact")
    assert collect_sorted_tuples(notes.read()) == FIRST_ROWS


def test_reset_rejects_namespace_with_managed_tables(spark, warehouse, notes):
    spark.range(1).write.saveAsTable(f"{warehouse.name}_core.by_hand")
    with pytest.raises(RuntimeError, match="managed tables"):
        warehouse.reset_namespace("core")
    assert spark.table(f"{warehouse.name}_core.by_hand").count() == 1


def test_warehouse_location_supports_quotes_and_spaces(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "six o'clock runs"))
    assert (
        collect_sorted_tuples(
            warehouse.publish(NOTES, make_df(spark, NOTES.schema, FIRST_ROWS))
        )
        == FIRST_ROWS
    )


def test_warehouse_name_must_be_valid_identifier(spark):
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, name="a; DROP")


def test_warehouse_rejects_name_in_use_for_another_location(spark, warehouse, notes):
    other_warehouse = Warehouse(spark, name=warehouse.name)
    for operation in (
        lambda: other_warehouse.table(NOTES),
        lambda: other_warehouse.reset_namespace("core"),
    ):
        with pytest.raises(ValueError, match="in use"):
            operation()
    assert collect_sorted_tuples(notes.read()) == FIRST_ROWS
