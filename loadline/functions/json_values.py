"""Strict parsing of JSON bodies.

Spark's typed parsing coerces mismatched types and cannot distinguish a missing key from null, while
VARIANT rejects the entire value on a duplicate key. Schemas therefore declare leaf fields as
STRING, and the body is tagged before parsing: every JSON string, including keys, is prefixed with a
colon, and null becomes "n:". A leaf is then null if its key is missing; otherwise its prefix
identifies its JSON type. For duplicate keys, the last value is used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    lit,
    md5,
    regexp_replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from loadline.functions.basics import ColumnOrName, finite, or_else

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_NULL = r'"((?:[^"\\]++|\\.)*+)"|(n)ull'


def parse(body: ColumnOrName, schema: str) -> Column:
    """Parse a valid JSON body with a schema. Fields with a mismatched structure become null."""
    return as_record(regexp_replace(body, _STRING_OR_NULL, '"$2:$1"'), schema)


def is_object(body: ColumnOrName) -> Column:
    """Check whether the entire body is exactly one valid JSON object.

    Spark stops parsing after the first value, so the body is wrapped in an array and followed by a
    sentinel, which is the second element only if there is no trailing content. The sentinel holds
    the body's own digest, so the body cannot forge it.
    """
    digest = md5(body)
    wrapped = concat(lit("["), body, lit(',{"body seal":"'), digest, lit('"}]'))
    elements = from_json(wrapped, "array<struct<`body seal` string>>", _STANDARD_JSON)
    sentinels = transform(
        elements, lambda x: when(x.isNotNull(), or_else(x["body seal"], ""))
    )
    return or_else(sentinels == array(lit(""), digest), False)


def as_record(value: Column, schema: str) -> Column:
    """Parse a tagged JSON object into a struct with the given schema."""
    spark_schema = StructType.fromDDL(schema)
    return from_json(value, _with_tagged_keys(spark_schema), _STANDARD_JSON).cast(
        spark_schema
    )


def as_text(value: Column) -> Column:
    return when(value.startswith(":"), substr(value, lit(2)))


def as_digits(value: Column) -> Column:
    """Return a JSON integer of any size as a string, or null for other values."""
    return when(value.rlike(r"\A-?[0-9]++\z"), value)


def as_integer(value: Column) -> Column:
    return value.try_cast("bigint")


def as_number(value: Column) -> Column:
    return finite(value.try_cast("double"))


def as_texts(value: Column) -> Column:
    """Return the string elements of a JSON array in order, or null if it is not an array."""
    elements = when(value.startswith("["), from_json(value, "array<string>"))
    return array_compact(transform(elements, as_text))


def as_type(value: Column, data_type: str) -> Column:
    """Convert the value to ``data_type``, or return null if its JSON type does not match."""
    converters = {"string": as_text, "bigint": as_integer, "double": as_number}
    return {**converters, "array<string>": as_texts}[data_type](value)


def _with_tagged_keys(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [StructField(f":{f.name}", _with_tagged_keys(f.dataType)) for f in data_type]
    )
