"""A small set of input tables covering the edge cases that their schemas allow.

All data here, including the API keys and malformed response bodies, is synthetic.
"""

import json
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from skymart.schemas import MEASURES
from skymart.sources import inputs
from tests.rows import at, bronze_row, epoch, append_input_file, make_payload

MAX_LONG, MAX_INT = 2**63 - 1, 2**31 - 1
START = at("2024-12-17 00:00")
HOT_CITY = 7

# Cities chained across the antimeridian, co-located, polar, isolated, or with invalid coordinates.
POSITIONS = {
    1: (10.0, 179.9),
    2: (10.0, -179.9),
    3: (10.1, -179.75),
    4: (10.1, 180.0),
    5: (10.1, -180.0),
    HOT_CITY: (10.25, -179.6),
    8: (90.0, 12.0),
    9: (89.9, -100.0),
    10: (89.88, 80.0),
    0: (-45.0, 0.0),
    -3: (91.0, 0.0),
    MAX_LONG: (None, 3.0),
    -MAX_LONG - 1: (-45.1, 0.1),
}
ID_STRINGS = [
    *(
        None,
        "",
        "  ",
        " 7 ",
        "+7",
        "007",
        "7.0",
        "7e0",
        "\t8",
        "9\n",
        "٣",
        "x1",
        "+",
        "1 2",
        "-0",
    ),
    *("1", "2", "2", "3", "4", "-3", "10", "77", str(MAX_LONG), str(MAX_LONG + 1)),
]
NAMES = [None, "", "Åby", "Åby", "åby", "Åby ", 'Say "when", 12:30', "北港"]
COUNTRIES = [None, "", "XA", "XA", "xa", "XB"]
EDGE_DIRECTIONS = [0, 22, 23, 180, 337, 338, 360, -5, 999]
EDGE_RUN_IDS = ["", "a=b %20+é", "007"]
EDGE_TIMESTAMPS = [
    *(
        None,
        0,
        -1,
        -MAX_INT - 1,
        MAX_INT,
        epoch("2024-02-29 00:30"),
        epoch("2023-01-01 00:00"),
    ),
    *(
        epoch("2022-12-31 23:59:59"),
        epoch("2024-12-31 23:59:59"),
        epoch("2025-01-01 00:00"),
    ),
]
EDGE_TIMESTAMP_STRINGS = [
    *("", "soon", "2024-12-18", "2024-12-18T10:00:00", "2024-12-18 10:00:00.5"),
    *(
        "2024-02-30 10:00:00",
        "2024-12-18 24:00:00",
        "2024-12-18 10:60:00",
        " 2024-12-18 10:00:00",
    ),
]
EDGE_RESPONSE_BODIES = [
    *(
        None,
        "",
        " \n ",
        "null",
        "[]",
        "7",
        '"text"',
        "{}",
        "<html>busy</html>",
        '{"id":1,"dt":',
    ),
    '[{"id":1,"dt":1734400000}]',
    '{"id":1,"dt":1734400000} trailing',
    '{"id":1,"dt":1734400000},{"id":2}',
    "{'id':1,'dt':1734400000}",
    '{"cod":"404","message":"city not found"}',
    '\n {"id":1,"dt":1734400000,"cod":"200","indented":true}',
    '{"ID":1,"dt":1734400000}',
    '{"id":"1","dt":1734400000}',
    '{"id":1.0,"dt":1734400000}',
    '{"id":1,"dt":1.7344e9}',
    '{"id":9223372036854775808,"dt":1734400000}',
    '{"id":1,"dt":null,"main":null}',
    '{"id":2,"dt":1734400000,"main":[1],"wind":"calm","weather":{"id":1},"sys":7}',
    '{"id":2,"dt":1734400000,"main":{"temp":"280","pressure":1000.5,"humidity":2147483648}}',
    '{"id":3,"dt":1734400000,"main":{"temp":2.8e2,"Temp":1},"weather":[null,7,{"id":"x"}]}',
    '{"id":3,"dt":1734400000,"rain":{"1h":0.5},"a:1":"b:2","wind":{"speed":-0,"gust 10m":3}}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[inputs.InputTable, list[dict]]:
    """Generate shuffled rows for every input table, with duplicates in all but the run log."""
    rng = random.Random(seed)
    tables = {
        inputs.CITIES: [_make_city_entry(rng, raw_id) for raw_id in ID_STRINGS],
        inputs.SILVER: _make_silver_rows(rng),
        inputs.BRONZE: _make_bronze_rows(rng),
        inputs.RESPONSES: _make_responses(rng),
        inputs.LEGACY_HOURLY: _make_hourly_rows(rng),
        inputs.LOAD_LOG_CHANGES: [
            _make_log_message(rng, change_id) for change_id in range(60)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    logged_hours = rng.sample(range(130), 117)
    return {
        **tables,
        inputs.LOAD_LOG: [_make_log_entry(rng, hour) for hour in logged_hours],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write each table as three files."""
    for table, rows in generate_edge_case_tables(seed).items():
        for part in range(3):
            append_input_file(data_dir, table, rows[part::3])


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: Sequence, rate: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _load_start(hour: int) -> datetime:
    """Return a load's start time. Some fall exactly on the hour, including 00:00 and 06:00."""
    return START + timedelta(hours=hour, seconds=hour % 3 * 901.25)


def _format_timestamp(seconds: int | None) -> str | None:
    return (
        None
        if seconds is None
        else f"{datetime.fromtimestamp(seconds, UTC):%Y-%m-%d %H:%M:%S}"
    )


def _make_readings(rng: random.Random, hours: range) -> list[dict]:
    city_ids = [*POSITIONS, *[HOT_CITY] * 6, None]
    polls = [
        (hour, city_id) for hour in hours for city_id in city_ids if rng.random() < 0.85
    ]
    obs_ids = rng.sample(range(-5000, 5000), len(polls))
    return [_make_reading(rng, obs_id, *poll) for obs_id, poll in zip(obs_ids, polls)]


def _make_reading(
    rng: random.Random, obs_id: int, hour: int, city_id: int | None
) -> dict:
    loaded_at = _load_start(hour)
    delay = _maybe_edge_case(
        rng, rng.choice([0, 60, 600]), [-900, 3600, 3601, 30_000, 200_000], 0.15
    )
    dt = _maybe_edge_case(
        rng, int(loaded_at.timestamp()) - delay, EDGE_TIMESTAMPS, 0.03
    )
    lat, lon = POSITIONS.get(city_id, (None, None))
    temp = (
        269
        + abs(hour % 24 - 12) / 2
        + rng.randrange(12) / 4
        + (7 if city_id == 3 else 0)
    )
    values = {
        "city_name": _maybe_edge_case(rng, f"City {city_id}", NAMES),
        "country": _maybe_edge_case(
            rng, COUNTRIES[(city_id or 0) % len(COUNTRIES)], COUNTRIES
        ),
        "timezone": _maybe_edge_case(
            rng, (city_id or 0) % 27 * 3600 - 45_000, [0, 50_400]
        ),
        "lat": lat,
        "lon": lon,
        "temp": _maybe_edge_case(
            rng, temp, [273.15, 0.0, -0.0, -12.5, 1e6, 180.0, 340.0]
        ),
        "temp_min": temp - 1,
        "temp_max": temp + 0.1,
        "pressure": _maybe_edge_case(
            rng, rng.randrange(990, 1030), [0, MAX_INT, -MAX_INT]
        ),
        "humidity": _maybe_edge_case(rng, rng.randrange(101), [255, -7]),
        "visibility": rng.choice([0, 9300, 10_000, 10_001]),
        "wind_speed": _maybe_edge_case(rng, rng.randrange(60) / 10, [0.0, -1.0], 0.15),
        "wind_deg": _maybe_edge_case(rng, rng.randrange(361), EDGE_DIRECTIONS, 0.3),
        "wind_gust": _maybe_edge_case(rng, rng.choice([None, 5.5, 17.1]), [17.2, 30.0]),
        "clouds_all": float(rng.randrange(101)),
    }
    if city_id == 2 and hour % 40 > 15:
        values |= {"temp": 272.0, "pressure": 1000, "humidity": 50}
    values = {
        name: _maybe_edge_case(rng, value, [None], 0.03)
        for name, value in values.items()
    }
    if city_id == 0:
        values |= dict.fromkeys(MEASURES)
    return {
        "obs_id": obs_id,
        "city_id": city_id,
        "dt": dt,
        "date_text": _maybe_edge_case(
            rng,
            _format_timestamp(dt),
            [None, "2023-05-05 05:05:05", *EDGE_TIMESTAMP_STRINGS],
        ),
        "load_run_id": _maybe_edge_case(rng, f"load/{hour}", [f"LOAD/{hour}"], 0.01),
        "created_on": loaded_at,
        "created_by": "tester",
        **values,
    }


def _make_silver_rows(rng: random.Random) -> list[dict]:
    """Generate just over four days of loads, with a two-day gap for one city."""
    rows = _make_readings(rng, range(103))
    return [
        row
        for row in rows
        if not (row["city_id"] == 9 and row["created_on"].day in (18, 19))
    ]


def _make_bronze_rows(rng: random.Random) -> list[dict]:
    conditions = [
        None,
        {},
        *({"main": main} for main in ("Rain", "Snow", "rain", "Clear", "Fog")),
    ]
    rows = []
    for row in _make_readings(rng, range(96, 124)):
        row["weather"] = _maybe_edge_case(
            rng, rng.choices(conditions, k=rng.randrange(4)), [None]
        )
        row["city_id"] = _maybe_edge_case(rng, row["city_id"], [77])
        row = bronze_row(row)
        partial_result = {**row["result"], "main": None, "coord": None}
        rows.append(
            {
                **row,
                "result": _maybe_edge_case(
                    rng, row["result"], [None, {}, partial_result]
                ),
            }
        )
    return rows


def _make_responses(rng: random.Random) -> list[dict]:
    statuses = [None, 404, 429, 499, 500, 599, 600]
    errors = [
        None,
        "",
        "appid=",
        "GET /w?appid=made-up&id=1 failed; appid=also-made-up\tagain",
    ]
    response_ids = iter(rng.sample(range(10_000), 10_000))
    rows = []
    for request_id, row in enumerate(_make_readings(rng, range(100, 125))):
        for attempt in range(1, _maybe_edge_case(rng, 1, [2, 3, 4], 0.3) + 1):
            body = json.dumps(
                make_payload(row),
                indent=rng.choice([None, 1]),
                ensure_ascii=rng.random() < 0.5,
            )
            rows.append(
                {
                    "response_id": next(response_ids),
                    "request_id": request_id,
                    "attempt": _maybe_edge_case(rng, attempt, [1, 2]),
                    "load_run_id": _maybe_edge_case(
                        rng, row["load_run_id"], EDGE_RUN_IDS, 0.02
                    ),
                    "city_id": row["city_id"] or 0,
                    "requested_at": row["created_on"]
                    + timedelta(minutes=rng.choice([0, 0, 90])),
                    "status": _maybe_edge_case(rng, 200, statuses, 0.3),
                    "latency_ms": _maybe_edge_case(
                        rng, rng.randrange(90), [None, 30_000, MAX_INT]
                    ),
                    "body": _maybe_edge_case(rng, body, EDGE_RESPONSE_BODIES, 0.3),
                    "error": rng.choice(errors),
                }
            )
    return rows


def _make_hourly_rows(rng: random.Random) -> list[dict]:
    flags = [None, "True", "True", "true", "True ", ""]
    return [
        {
            **row,
            "time_id": _maybe_edge_case(rng, row["created_on"].hour + 1, [0, 25]),
            "date_key_id": _maybe_edge_case(
                rng, f"{row['created_on']:%Y%m%d}", ["", "2024/12"], 0.02
            ),
            "forecast_flag": _maybe_edge_case(rng, "False", flags, 0.4),
        }
        for row in _make_readings(rng, range(48))
        if row["city_id"] is not None and row["date_text"] is not None
    ]


def _make_city_entry(rng: random.Random, raw_id: str | None) -> dict:
    lat, lon = rng.choice(list(POSITIONS.values()))
    name = rng.choice(NAMES)
    country = rng.choice(COUNTRIES)
    return {"id": raw_id, "name": name, "country": country, "lat": lat, "lon": lon}


def _make_log_entry(rng: random.Random, hour: int) -> dict:
    start = _load_start(_maybe_edge_case(rng, hour, [hour - 1]))
    return {
        "id": f"load/{hour}",
        "load_type": "PROCESSED",
        "table_name": _maybe_edge_case(
            rng, "weather_silver", ["weather_bronze", "Weather_Silver"], 0.2
        ),
        "process_start_time": start,
        "process_end_time": _maybe_edge_case(
            rng, start + timedelta(seconds=rng.random()), [None], 0.1
        ),
        "status": _maybe_edge_case(rng, "COMPLETED", ["EXTRACTING", "completed"], 0.15),
        "comments": rng.choice([None, "kept"]),
        "start_date_time": _maybe_edge_case(
            rng, start - timedelta(minutes=10), [None], 0.2
        ),
        "end_date_time": _maybe_edge_case(rng, start, [None], 0.2),
        "created_on": start,
        "created_by": "tester",
    }


def _make_log_message(rng: random.Random, change_id: int) -> dict:
    return {
        **_make_log_entry(rng, rng.randrange(120, 145)),
        "change_id": change_id,
        "change_kind": rng.choice(["OPEN", "CLOSE", "CLOSE", "close"]),
        "changed_at": _load_start(rng.randrange(3)),
        "status": rng.choice(["EXTRACTING", "COMPLETED", "FAILED"]),
        "comments": rng.choice([None, "", f"message {change_id}"]),
        "created_by": rng.choice([None, f"loader {change_id}"]),
    }
