"""Schema definitions and validation for the star schema and its input feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a table or column is missing, or a column has an incompatible type."""


def _build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINE_FIELDS = {
    "customer_key": LongType(),
    "track_key": LongType(),
    "date_key": LongType(),
    "billing_location_key": LongType(),
    "quantity": IntegerType(),
    "line_total": DecimalType(18, 4),
}
_PROFILE_FIELDS = {
    "first_name": StringType(),
    "last_name": StringType(),
    "country": StringType(),
}

SCHEMAS = {
    "fact_sales": _build_struct(invoice_id=LongType(), **_LINE_FIELDS),
    "dim_customer": _build_struct(
        customer_key=LongType(), customer_id=LongType(), **_PROFILE_FIELDS
    ),
    "dim_track": _build_struct(
        track_key=LongType(), genre_name=StringType(), artist_name=StringType()
    ),
    "dim_date": _build_struct(date_key=LongType(), date=DateType(), year=IntegerType()),
    "dim_billing_location": _build_struct(
        billing_location_key=LongType(), country=StringType()
    ),
    "sales_feed": _build_struct(
        record_id=LongType(),
        file_name=StringType(),
        sent_at=TimestampNTZType(),
        body=StringType(),
    ),
    "invoice_revisions": _build_struct(
        invoice_id=LongType(),
        revision=IntegerType(),
        line_no=IntegerType(),
        revised_at=TimestampNTZType(),
        voided=BooleanType(),
        **_LINE_FIELDS,
    ),
    "customer_updates": _build_struct(
        update_id=LongType(),
        customer_id=LongType(),
        **_PROFILE_FIELDS,
        changed_at=TimestampNTZType(),
    ),
}

DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_track": "track_key",
    "dim_date": "date_key",
    "dim_billing_location": "billing_location_key",
}
STAR_TABLES = ("fact_sales", *DIMENSION_KEYS)
FACT_COLUMNS = tuple(SCHEMAS["fact_sales"].names)
PROFILE_COLUMNS = tuple(_PROFILE_FIELDS)

_INTEGER_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    """Return whether the numeric type ``actual`` can be widened losslessly to ``expected``."""
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            0 <= expected.scale - actual.scale <= expected.precision - actual.precision
        )
    return (
        expected in _INTEGER_TYPES
        and actual in _INTEGER_TYPES[: _INTEGER_TYPES.index(expected)]
    )


def resolve_stored_schema(table: str, stored_names: list[str]) -> StructType:
    """Return the declared schema with the column names used in the table's files."""
    names = {_normalize_column_name(name): name for name in stored_names}
    return _build_struct(
        **{
            names[_normalize_column_name(field.name)]: field.dataType
            for field in SCHEMAS[table]
        }
    )


def conform_to_schema(
    table: str, df: DataFrame, extra_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Validate ``df`` against the declared schema and select its columns, plus ``extra_cols``.

    Name matching ignores case and underscores (``InvoiceId`` matches ``invoice_id``) and narrower
    numeric types are upcast, so tables copied from a SQL database need no rewriting. Missing
    columns and other type mismatches raise a :class:`SchemaError` listing every offending column.
    """
    actual_fields = {_normalize_column_name(field.name): field for field in df.schema}
    columns, errors = [], []
    for field in SCHEMAS[table]:
        actual = actual_fields.get(_normalize_column_name(field.name))
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif (actual.name, actual.dataType) == (field.name, field.dataType):
            columns.append(field.name)
        elif actual.dataType == field.dataType or _can_upcast(
            actual.dataType, field.dataType
        ):
            columns.append(F.col(actual.name).cast(field.dataType).alias(field.name))
        else:
            errors.append(
                f"column {field.name} is {actual.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.select(*columns, *extra_cols)
