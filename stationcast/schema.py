"""Column names, physical constants and table schemas shared by every job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

LABEL = "temperature"
SENSOR_FEATURES = ("precipitation", "pressure", "humidity")
CALENDAR_FEATURES = ("hour_utc", "month_utc")
MEASUREMENTS = (LABEL, *SENSOR_FEATURES)
FEATURES = (*SENSOR_FEATURES, *CALENDAR_FEATURES)
MODEL_COLUMNS = (LABEL, *FEATURES)

# Default random seed for sampling, splitting, data generation and training.
SEED = 42

# Sentinel value that a logger writes when its sensor fails.
FAULT_CODE = -9999.0

# Required station export headers, keyed by target column.
EXPORT_HEADERS = {
    "date": "Data",
    "time": "Hora UTC",
    "temperature": "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)",
    "precipitation": "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
    "pressure": "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)",
    "humidity": "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)",
}

# Defaults for jobs that impute missing values instead of dropping rows.
FILL_DEFAULTS = {
    "temperature": 0.0,
    "precipitation": 0.0,
    "pressure": 1013.0,
    "humidity": 50.0,
    "hour_utc": 12,
    "month_utc": 6,
}


class FeatureDomain(NamedTuple):
    """The valid range of a request feature, with inclusive bounds."""

    low: float
    high: float
    whole: bool = False


# The allowed input ranges of a temperature request.
REQUEST_DOMAINS = {
    "precipitation": FeatureDomain(0, 50),
    "pressure": FeatureDomain(900, 1050),
    "humidity": FeatureDomain(0, 100),
    "hour_utc": FeatureDomain(0, 23, whole=True),
    "month_utc": FeatureDomain(1, 12, whole=True),
}

# The default value of each request field.
DEFAULT_REQUEST = {
    "precipitation": 5.0,
    "pressure": 1013.0,
    "humidity": 60.0,
    "hour_utc": 12,
    "month_utc": 6,
}

REQUEST_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in SENSOR_FEATURES]
    + [StructField(name, IntegerType()) for name in CALENDAR_FEATURES]
)
OBSERVATION_SCHEMA = StructType(
    [StructField(LABEL, DoubleType()), *REQUEST_SCHEMA.fields]
)

FOREST_NODES_TYPE = (
    "array<struct<tree_no int, node_no int, feature string, threshold double,"
    " node_rows bigint, node_mean double, node_variance double>>"
)

TABLE_SCHEMAS = {
    "export_files": (
        "export_id bigint, station_id bigint, file_name string, received_at timestamp,"
        " file_bytes binary"
    ),
    "observations": (
        "obs_id bigint, station_id bigint, obs_ts timestamp, received_at timestamp,"
        " temperature double, precipitation double, pressure double, humidity double,"
        " hour_utc int, month_utc int"
    ),
    "feed_readings": (
        "reading_id bigint, station_id bigint, received_at timestamp, date_text string,"
        " time_text string, temperature_text string, precipitation_text string,"
        " pressure_text string, humidity_text string"
    ),
    "requests": (
        "request_id bigint, station_id bigint, requested_at timestamp, precipitation double,"
        " pressure double, humidity double, hour_utc double, month_utc double"
    ),
    "holdout_scores": (
        "example_id bigint, run_id bigint, station_id bigint, obs_ts timestamp,"
        " temperature double, prediction double"
    ),
    "saved_forests": f"model_id bigint, deployed_at timestamp, nodes {FOREST_NODES_TYPE}",
    "stations": "station_id bigint, station_code string, station_name string, region_code string",
}
