"""Tests for landing file ingestion. The corrupt lines and API key are synthetic."""

import os

from skymart.sources import landing
from tests.rows import collect_sorted_tuples, values


def drop(landing_dir, subdir: str, *lines: str) -> None:
    (landing_dir / subdir).mkdir(parents=True)
    (landing_dir / subdir / "answers.jsonl").write_text(
        "\n".join(lines), encoding="utf-8"
    )


def test_lines_are_parsed_or_quarantined_with_load_id_from_directory(
    warehouse, tmp_path
):
    parseable_lines = [
        '{"id":1,"dt":50}',
        '{"id":1,"dt":70,"main":"mistyped"}',
        '{"id":"2","dt":10}',
    ]
    drop(
        tmp_path / "in",
        "load=run-007",
        *parseable_lines,
        " ",
        '[{"id":3,"dt":1}]',
        "<p>appid=made-up</p>",
    )
    landing.ingest(warehouse, str(tmp_path / "in"))
    assert collect_sorted_tuples(landing.summarise_ingested_lines(warehouse)) == [
        ("007", 5, 2, 2, 1, 50, 70)
    ]
    corrupt_lines = values(warehouse.read(landing.CORRUPT_LINES), "line")
    assert corrupt_lines == ["<p>appid=***</p>", '[{"id":3,"dt":1}]']


def test_second_ingest_processes_only_new_directories(warehouse, tmp_path):
    for load_id in ("first", "second"):
        drop(tmp_path / "in", f"load=run-{load_id}", '{"id":1,"dt":1}', "{cut")
        landing.ingest(warehouse, str(tmp_path / "in"))
    load_counts = [
        summary[:3]
        for summary in collect_sorted_tuples(
            landing.summarise_ingested_lines(warehouse)
        )
    ]
    assert load_counts == [("first", 2, 1), ("second", 2, 1)]


def test_ingests_late_file_without_rereading_processed_files(warehouse, tmp_path):
    drop(tmp_path / "in", "load=run-a", '{"id":1,"dt":1}')
    landing.ingest(warehouse, str(tmp_path / "in"))
    (tmp_path / "in/load=run-a/answers.jsonl").write_text(
        "would be corrupt if read again"
    )
    late_file = tmp_path / "in/load=run-a/more.jsonl"
    late_file.write_text('{"id":2,"dt":2}')
    os.utime(late_file, (1e9, 1e9))
    for _ in range(2):
        landing.ingest(warehouse, str(tmp_path / "in"))
    assert collect_sorted_tuples(landing.summarise_ingested_lines(warehouse)) == [
        ("a", 2, 0, 2, 2, 1, 2)
    ]


def test_handles_empty_landing_directory(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    landing.ingest(warehouse, str(tmp_path / "in"))
    assert collect_sorted_tuples(landing.summarise_ingested_lines(warehouse)) == []
