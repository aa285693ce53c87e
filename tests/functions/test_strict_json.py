"""Test the decoder against Python's JSON parser. The malformed bodies are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skymart.functions import strict_json
from skymart.schemas import DOUBLE, INT, LONG, PAYLOAD, STRING
from tests.awkward import EDGE_RESPONSE_BODIES
from tests.rows import make_df, values

EDGE_CASE_BODIES = [
    '{"id":1,"id":2}',
    '{"id":1,"id":"2"}',
    '{"id":"1","id":2,"main":{"temp":1},"main":{"pressure":3}}',
    '{"id":1,}',
    '{"id":01}',
    '{"id":+1}',
    '{"main":{"temp":NaN}}',
    '{"main":{"temp":"NaN"},"id":true}',
    '{"id":1}{"id":2}',
    '{"id":1}]',
    '{"id":1,"x":[',
    '{"name":"line\nbreak"}',
    '{"id":1} // comment',
    '\t{ "\\u0069d" : 5, "name": "\'quoted\' \\"twice\\" \\\\", "dt": "soon" }\r\n',
    json.dumps({"name": "long " * 40_000, "cod": "200"}),
]

_NUMBERS = st.integers(-(2**64), 2**64) | st.floats(-1e30, 1e30) | st.integers(-9, 9)
_STRINGS = st.text(
    st.characters(codec="utf-8") | st.sampled_from("\"'\\{}[]:,7"), max_size=6
)
_JSON_VALUES = (
    st.none() | st.booleans() | _NUMBERS | _STRINGS | st.just([1]) | st.just({"id": 1})
)


def json_strategy_for(dtype: DataType) -> st.SearchStrategy:
    """Return a strategy for JSON values that usually, but not always, match `dtype`."""
    if isinstance(dtype, StructType):
        field_strategies = {
            field.name: json_strategy_for(field.dataType) for field in dtype
        }
        return st.fixed_dictionaries(
            {}, optional={**field_strategies, "Id": _JSON_VALUES}
        ) | st.just([])
    if isinstance(dtype, ArrayType):
        return st.lists(json_strategy_for(dtype.elementType), max_size=2) | st.just(
            "none"
        )
    return _STRINGS if dtype == STRING else _NUMBERS | _JSON_VALUES


def coerce_to_type(value, dtype: DataType):
    if isinstance(dtype, StructType) and isinstance(value, dict):
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in dtype
        }
    if isinstance(dtype, ArrayType) and isinstance(value, list):
        return [coerce_to_type(element, dtype.elementType) for element in value]
    if dtype in (INT, LONG) and type(value) is int:
        limit = 2**31 if dtype == INT else 2**63
        return value if -limit <= value < limit else None
    if dtype == DOUBLE and type(value) in (int, float):
        return float(value)
    return value if dtype == STRING else None


def parse_json_or_none(body: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None


def assert_decoded_like_python(spark, bodies):
    df = make_df(spark, "body string", [(body,) for body in bodies])
    decoded_df = df.withColumn("result", strict_json.decode(F.col("body"), PAYLOAD))
    for row in decoded_df.toArrow().to_pylist():
        assert row["result"] == coerce_to_type(
            parse_json_or_none(row["body"]), PAYLOAD
        ), row["body"]


def test_decode_matches_python_on_edge_cases(spark):
    assert_decoded_like_python(spark, EDGE_RESPONSE_BODIES + EDGE_CASE_BODIES)


def test_truncated_body_decodes_to_null(spark):
    body = '{"id":1,"weather":[{"main":"}]"}],"main":{"temp":2.5}}'
    assert_decoded_like_python(spark, [body[:end] for end in range(len(body) + 1)])


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(json_strategy_for(PAYLOAD), min_size=12, max_size=12))
def test_decode_matches_python_on_random_payloads(spark, payloads):
    assert_decoded_like_python(spark, [json.dumps(payload) for payload in payloads])


def test_shape_preserves_keys_and_types_but_masks_values(spark):
    body = (
        '{"1h" : -12.50, "a:1\\"":["x:2", 31, true, null], "n":{"e":2E-3,"s":"\\":9"}}'
    )
    df = make_df(spark, "body string", [(body,)])
    shapes_df = df.withColumn("shape", strict_json.shape(df.body))
    assert values(shapes_df, "shape") == [
        '{"1h" : 0.0, "a:1\\"":["0", 0, true, null], "n":{"e":0E0,"s":"0"}}'
    ]
