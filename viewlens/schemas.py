"""Explicit schemas for all inputs. Schemas are never inferred, and columns are matched by name."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


VIEWING_PAYLOAD = build_struct(
    Contract=StringType(),
    Mac=StringType(),
    AppName=StringType(),
    TotalDuration=LongType(),
)

CONTENT_LOG = build_struct(
    _id=StringType(), file_date=DateType(), _source=VIEWING_PAYLOAD
)

CONTENT_LATE = build_struct(
    delivery_id=LongType(),
    received_at=TimestampType(),
    _id=StringType(),
    file_date=DateType(),
    _source=VIEWING_PAYLOAD,
)

CONTENT_LINES = build_struct(
    line_id=LongType(), file_name=StringType(), line=StringType()
)

SEARCH_LOG = build_struct(
    event_id=LongType(),
    folder_date=DateType(),
    event_time=TimestampType(),
    user_id=StringType(),
    keyword=StringType(),
    category=StringType(),
    client=build_struct(
        platform=StringType(),
        network=build_struct(kind=StringType(), isp=StringType()),
    ),
    plans=ArrayType(StringType()),
)

# Search files omit folder_date, which comes from the name of their daily folder.
SEARCH_FILE = StructType([field for field in SEARCH_LOG if field.name != "folder_date"])

KEYWORD_MAP = build_struct(
    entry_no=StringType(), keyword=StringType(), category=StringType()
)

LABEL_LINES = build_struct(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line=StringType(),
)

USER_CONTRACTS = build_struct(
    user_id=StringType(), contract=StringType(), linked_at=TimestampType()
)

ARCHIVE = {
    "content_log": CONTENT_LOG,
    "content_late": CONTENT_LATE,
    "content_lines": CONTENT_LINES,
    "search_log": SEARCH_LOG,
    "keyword_category": KEYWORD_MAP,
    "label_lines": LABEL_LINES,
    "user_contracts": USER_CONTRACTS,
}
