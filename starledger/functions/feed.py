"""Parsing and validation of raw text records from the sales feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.sources.schema import SCHEMAS

ACCEPTED = "accepted"

# Regex for a non-empty field, by column type. The digit limits prevent overflow.
_FIELD_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "int": r"-?[0-9]{1,9}",
    "decimal(18,4)": r"-?[0-9]{1,14}(?:\.[0-9]{1,4})?",
}
_FIELDS = SCHEMAS["fact_sales"].fields

# Possessive quantifiers on spaces keep matching linear-time on malformed records of any length.
_RECORD_PATTERN = ",".join(
    f" *+(?:{_FIELD_PATTERNS[field.dataType.simpleString()]})? *+" for field in _FIELDS
)


def record_status(body: Column) -> Column:
    """Return ``accepted`` or the first failed check: ``empty``, ``field_count``, ``bad_value``."""
    return (
        F.when(body.rlike(rf"\A{_RECORD_PATTERN}\z"), ACCEPTED)
        .when(body.isNull() | (F.trim(body) == ""), "empty")
        .when(F.size(F.split(body, ",")) != len(_FIELDS), "field_count")
        .otherwise("bad_value")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``status`` and parse ``body`` into the fact columns, which are null for rejected rows."""
    with_status = records.withColumn("status", record_status(F.col("body")))
    raw_fields = F.when(F.col("status") == ACCEPTED, F.split("body", ","))
    parsed_columns = {
        field.name: F.trim(F.get("_fields", index)).try_cast(field.dataType)
        for index, field in enumerate(_FIELDS)
    }
    return (
        with_status.withColumn("_fields", raw_fields)
        .withColumns(parsed_columns)
        .drop("_fields")
    )
