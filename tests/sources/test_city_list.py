from skymart import schemas
from skymart.sources import city_list
from tests.rows import make_df, collect_sorted_tuples, values


def test_deduplicates_valid_ids_and_records_rejection_reasons(spark, warehouse):
    ids = ["7", " +007 ", "-1", None, " ", "7.0", "7.0", str(2**63)]
    city_list.store_poll_list(
        warehouse, make_df(spark, schemas.CITIES, [{"id": i} for i in ids])
    )
    assert values(warehouse.read(city_list.POLL_LIST), "city_id") == [-1, 7]
    assert collect_sorted_tuples(warehouse.read(city_list.REJECTED_ENTRIES)) == [
        (None, 1, "missing"),
        (" ", 1, "missing"),
        ("7.0", 2, "not_a_number"),
        (str(2**63), 1, "not_a_number"),
    ]
