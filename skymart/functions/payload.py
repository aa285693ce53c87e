"""Parse, validate and flatten API responses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skymart.functions import strict_json, utc
from skymart.schemas import PAYLOAD

HTTP_OK = 200
HTTP_THROTTLED = 429

# Maps each flattened column to its path in the payload.
FLAT_PATHS = {
    "city_id": "id",
    "city_name": "name",
    "timezone": "timezone",
    "country": "sys.country",
    "lat": "coord.lat",
    "lon": "coord.lon",
    "temp": "main.temp",
    "temp_min": "main.temp_min",
    "temp_max": "main.temp_max",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "visibility": "visibility",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "wind_gust": "wind.gust",
    "clouds_all": "clouds.all",
}

# Fields loaded into silver only if its schema is extended with a column of the same name.
OPTIONAL_PATHS = {
    "feels_like": "main.feels_like",
    "sea_level": "main.sea_level",
    "grnd_level": "main.grnd_level",
    "sunrise": "sys.sunrise",
    "sunset": "sys.sunset",
    "weather": "weather",
}


def decode(body_col: str = "body") -> Column:
    """Parse a response body into a payload struct. Null unless it is one complete JSON object."""
    return strict_json.decode(F.col(body_col), PAYLOAD)


def flat_columns() -> list[Column]:
    """Flatten the payload in `result` into reading columns without changing the values."""
    return [
        F.col("result.dt").alias("dt"),
        utc.format_epoch("result.dt").alias("date_text"),
        *[F.col(f"result.{path}").alias(name) for name, path in FLAT_PATHS.items()],
    ]


def leaf_columns(
    value: Column, data_type: DataType = PAYLOAD, path: Sequence[str] = ()
) -> list[Column]:
    """Return all leaf fields, aliased by path. Arrays yield their size and one array per leaf."""
    if isinstance(data_type, StructType):
        children = [
            (value[field.name], field.dataType, [*path, field.name])
            for field in data_type
        ]
        return [leaf for child in children for leaf in leaf_columns(*child)]
    if isinstance(data_type, ArrayType):
        size = F.array_size(value).alias("_".join([*path, "count"]))
        return [size, *leaf_columns(value, data_type.elementType, path)]
    return [value.alias("_".join(path))]


def missing_key() -> Column:
    """Return the reason code for the first key missing from `result`, or null if it has both."""
    no_id = F.col("result.id").isNull()
    no_dt = F.col("result.dt").isNull()
    return F.when(no_id, "no_id").when(no_dt, "no_dt")


def is_failure() -> Column:
    """Check whether `status` indicates a non-200 response or no response. Never null."""
    return ~F.col("status").eqNullSafe(HTTP_OK)


def reject_reason() -> Column:
    """Return the first rejection reason for `status` and `result`, or null if both are valid."""
    return (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != HTTP_OK, "http_status")
        .when(F.col("result").isNull(), "not_json")
        .otherwise(missing_key())
    )
