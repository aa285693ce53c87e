import math

import pytest
from pyspark.sql import functions as F

from skymart.functions import geo
from skymart.functions.measures import mean_direction, type_preserving_means
from skymart.functions.secrets import mask_body, mask_message
from tests.rows import make_df, collect_sorted_tuples


@pytest.mark.parametrize(
    ("directions", "mean"),
    [
        ([350, 10], 0.0),
        ([360], 0.0),
        ([90, 180, None], 135.0),
        ([0, 180], None),
        ([None], None),
    ],
)
def test_mean_direction_computes_circular_mean(spark, directions, mean):
    df = make_df(spark, "degrees int", [(value,) for value in directions])
    assert collect_sorted_tuples(df.select(mean_direction(F.col("degrees")))) == [
        (mean,)
    ]


def test_type_preserving_means_truncate_integers_toward_zero(spark):
    df = make_df(
        spark, "temp double, pressure int, humidity int", [(1.0, 1, -1), (2.0, 2, -2)]
    )
    assert collect_sorted_tuples(df.select(*type_preserving_means(df.columns))) == [
        (1.5, 1, -1)
    ]


@pytest.mark.parametrize(
    ("one", "other", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((90, 10), (90, -70), 0),
        ((89, 0), (89, 180), 2),
        ((30, 20), (-30, -160), 180),
    ],
)
def test_great_circle_distance_handles_poles_and_antimeridian(
    spark, one, other, degrees
):
    points = [
        geo.point(F.lit(float(lat)), F.lit(float(lon))) for lat, lon in (one, other)
    ]
    ((metres,),) = collect_sorted_tuples(
        spark.range(1).select(geo.great_circle_distance(*points))
    )
    assert metres == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_M, abs=1e-3)


def test_masks_only_api_keys(spark):
    # These are dummy API keys.
    masked_df = spark.range(1).select(
        mask_message(F.lit("/w?appid=k1&id=7 then appid=k'2) and appid= alone")),
        mask_body(F.lit('{"url":"/w?appid=k3","see":"<a>appid=k4</a>"}')),
    )
    assert collect_sorted_tuples(masked_df) == [
        (
            "/w?appid=***&id=7 then appid=*** and appid= alone",
            '{"url":"/w?appid=***","see":"<a>appid=***</a>"}',
        )
    ]
