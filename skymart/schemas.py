"""Schemas for the weather API payload and the input tables that jobs read."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Stored in the API's units: kelvin, hPa, percent, metres, metres per second and degrees from north.
MEASURES = {
    "temp": DOUBLE,
    "temp_min": DOUBLE,
    "temp_max": DOUBLE,
    "pressure": INT,
    "humidity": INT,
    "visibility": INT,
    "wind_speed": DOUBLE,
    "wind_deg": INT,
    "wind_gust": DOUBLE,
    "clouds_all": DOUBLE,
}
LINEAGE = {"load_run_id": STRING, "created_on": TIMESTAMP, "created_by": STRING}
CITY_ATTRIBUTES = {"city_name": STRING, "lat": DOUBLE, "lon": DOUBLE, "country": STRING}

# Schema of a weather API response body, as stored in the bronze table.
PAYLOAD = struct_of(
    visibility=INT,
    timezone=INT,
    main=struct_of(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        pressure=INT,
        humidity=INT,
        sea_level=INT,
        grnd_level=INT,
    ),
    clouds=struct_of(all=DOUBLE),
    sys=struct_of(country=STRING, sunrise=LONG, sunset=LONG),
    dt=LONG,
    coord=struct_of(lon=DOUBLE, lat=DOUBLE),
    name=STRING,
    weather=ArrayType(struct_of(id=INT, main=STRING, description=STRING, icon=STRING)),
    cod=INT,
    id=LONG,
    wind=struct_of(speed=DOUBLE, deg=INT, gust=DOUBLE),
    base=STRING,
)

CITIES = struct_of(id=STRING, name=STRING, country=STRING, lat=DOUBLE, lon=DOUBLE)

RESPONSES = struct_of(
    response_id=LONG,
    request_id=LONG,
    attempt=INT,
    load_run_id=STRING,
    city_id=LONG,
    requested_at=TIMESTAMP,
    status=INT,
    latency_ms=INT,
    body=STRING,
    error=STRING,
)

BRONZE = struct_of(obs_id=LONG, result=PAYLOAD, **LINEAGE)

READING = {
    "obs_id": LONG,
    "dt": LONG,
    "date_text": STRING,
    "city_id": LONG,
    "city_name": STRING,
    "timezone": INT,
    "country": STRING,
    "lat": DOUBLE,
    "lon": DOUBLE,
    **MEASURES,
}
SILVER = struct_of(**READING, **LINEAGE)

# Legacy schema of the hourly fact table, which stores event time and the forecast flag as strings.
LEGACY_HOURLY = struct_of(
    obs_id=LONG,
    time_id=INT,
    date_key_id=STRING,
    city_id=LONG,
    **MEASURES,
    **LINEAGE,
    date_text=STRING,
    forecast_flag=STRING,
)

LOAD_LOG = struct_of(
    id=STRING,
    load_type=STRING,
    table_name=STRING,
    process_start_time=TIMESTAMP,
    process_end_time=TIMESTAMP,
    status=STRING,
    comments=STRING,
    start_date_time=TIMESTAMP,
    end_date_time=TIMESTAMP,
    created_on=TIMESTAMP,
    created_by=STRING,
)

LOAD_LOG_CHANGES = struct_of(
    change_id=LONG,
    change_kind=STRING,
    changed_at=TIMESTAMP,
    id=STRING,
    load_type=STRING,
    table_name=STRING,
    status=STRING,
    comments=STRING,
    start_date_time=TIMESTAMP,
    end_date_time=TIMESTAMP,
    created_by=STRING,
)
