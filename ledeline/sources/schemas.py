"""Input table schemas and schema validation for stored data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

# The index column that pandas wrote to legacy link files.
INDEX_COLUMN = "__index_level_0__"


class SchemaError(ValueError):
    """Raised when a required column is missing from stored data or has the wrong type."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINK_CONTENT = build_schema(url=STRING, hed=STRING, is_top=BOOLEAN, is_splash=BOOLEAN)
LINK_ROWS = build_schema(build_schema(page_dt=TIMESTAMP_NTZ, pos=INT), LINK_CONTENT)

TABLE_SCHEMAS = {
    "index_pages": build_schema(
        fetch_id=BIGINT,
        index_day=DATE,
        url=STRING,
        fetched_at=TIMESTAMP_NTZ,
        html=STRING,
    ),
    "snapshot_pages": build_schema(
        fetch_id=BIGINT, url=STRING, fetched_at=TIMESTAMP_NTZ, html=BINARY
    ),
    "raw_links": LINK_ROWS,
    "legacy_links": build_schema(
        build_schema(page_dt=STRING), LINK_CONTENT, **{INDEX_COLUMN: BIGINT}
    ),
    "harvest_runs": build_schema(
        run_id=BIGINT,
        started_at=TIMESTAMP_NTZ,
        start_date=DATE,
        end_date=DATE,
        page_limit=INT,
    ),
    "rerun_links": build_schema(
        build_schema(run_id=BIGINT, harvested_at=TIMESTAMP_NTZ), LINK_ROWS
    ),
    "link_labels": build_schema(
        label_id=BIGINT,
        url=STRING,
        hed=STRING,
        hand_label=STRING,
        labelled_at=TIMESTAMP_NTZ,
    ),
}


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing from ``source`` or has the wrong type."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaError(f"{source} does not match its schema: {'; '.join(errors)}.")
