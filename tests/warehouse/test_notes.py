from skymart.warehouse.notes import JsonStateStore


def test_round_trip_preserves_value_and_type(spark, tmp_path):
    store = JsonStateStore(spark, str(tmp_path))
    for value in (0, False, True, 1, {"days": ["mon"]}, None):
        store.write("topic", value)
        assert repr(JsonStateStore(spark, str(tmp_path)).read("topic")) == repr(value)


def test_writing_unchanged_value_is_noop(spark, tmp_path):
    store = JsonStateStore(spark, str(tmp_path))
    state_file = tmp_path / "topic.json"
    store.write("topic", None)
    assert not state_file.exists()
    store.write("topic", ["mon"])
    original_inode = state_file.stat().st_ino
    store.write("topic", ["mon"])
    assert state_file.stat().st_ino == original_inode
