"""Schema definitions for the feed, data zones and lookup tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RAW_SCHEMA = build_schema(
    request_id=TEXT,
    status_desc=TEXT,
    type_desc=TEXT,
    method_received_desc=TEXT,
    created_date=TIME,
    status_date=TIME,
    updated_date=TIME,
    location_county=TEXT,
    location_city=TEXT,
    location_zip_code=TEXT,
    location_x=DOUBLE,
    location_y=DOUBLE,
    location_lat=DOUBLE,
    location_long=DOUBLE,
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
TEXT_COLUMNS = tuple(field.name for field in RAW_SCHEMA if field.dataType == TEXT)
TIME_COLUMNS = tuple(field.name for field in RAW_SCHEMA if field.dataType == TIME)
COORDINATE_COLUMNS = tuple(
    field.name for field in RAW_SCHEMA if field.dataType == DOUBLE
)
VALUE_COLUMNS = tuple(name for name in RAW_COLUMNS if name != "request_id")

CURATED_SCHEMA = build_schema(
    request_id=TEXT,
    status_desc=TEXT,
    type_desc=TEXT,
    method_received=TEXT,
    method_received_desc=TEXT,
    created_date=TIME,
    month_created=TEXT,
    month=TEXT,
    year=INT,
    status_date=TIME,
    case_duration_days=INT,
    location_county=TEXT,
    location_city=TEXT,
    location_zip_code=TEXT,
    location_lat=DOUBLE,
    location_long=DOUBLE,
)
CURATED_COLUMNS = tuple(CURATED_SCHEMA.names)
PUBLISHED_RAW_COLUMNS = tuple(name for name in RAW_COLUMNS if name in CURATED_COLUMNS)

# Field names of a record in the source feed.
SOURCE_PREFIX = "sr_"
SOURCE_ID_FIELD = "sr_number"
SOURCE_FIELD_BY_COLUMN = {
    "request_id": SOURCE_ID_FIELD,
    **{name: SOURCE_PREFIX + name for name in VALUE_COLUMNS},
}
REQUIRED_ADDRESS_FIELDS = (
    "sr_location",
    "sr_location_lat_long",
    "sr_location_map_tile",
    "sr_location_map_page",
    "sr_location_street_name",
)
OPTIONAL_ADDRESS_FIELDS = ("sr_location_street_number", "sr_location_council_district")
REQUIRED_FIELDS = (*SOURCE_FIELD_BY_COLUMN.values(), *REQUIRED_ADDRESS_FIELDS)
SOURCE_FIELDS = (*REQUIRED_FIELDS, *OPTIONAL_ADDRESS_FIELDS)
SOURCE_SCHEMA = build_schema(**dict.fromkeys(SOURCE_FIELDS, TEXT))

FEED_SCHEMA = build_schema(record_id=LONG, payload=TEXT)
UPDATE_SCHEMA = build_schema(
    build_schema(update_id=LONG, delivered_at=TIME), RAW_SCHEMA
)
RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    run_id=LONG,
    page_offset=LONG,
    page_limit=INT,
    fetched_at=TIME,
    http_status=INT,
    body=TEXT,
)
ZIP_AREA_SCHEMA = build_schema(
    zip_code=TEXT,
    city=TEXT,
    county=TEXT,
    residents=INT,
    boundary=ArrayType(build_schema(lat=DOUBLE, lon=DOUBLE)),
)
