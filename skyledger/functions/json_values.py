"""Strict parsing of untrusted JSON using Spark's variant type.

Parsing with a fixed schema cannot distinguish a truncated document from a single type mismatch,
and it ignores trailing content after the first value. This module parses each document
all-or-nothing, then validates the type of each field.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark has no per-call options for these, so they are set on the input DataFrame's session.
_PARSER_SETTINGS = {
    # A type mismatch nulls only the affected field.
    "spark.sql.json.enablePartialResults": "true",
    # For duplicate keys, keep the last value instead of rejecting the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, shape: str = "variant"
) -> DataFrame:
    """Parse `input_col` as JSON of type `shape` and add the result as `output_col`.

    `shape` is `variant` or `array<string>`. The result is null unless the input is exactly one
    complete value of that type.
    """
    for name, value in _PARSER_SETTINGS.items():
        df.sparkSession.conf.set(name, value)
    # Wrap the text as the first of two array elements to detect trailing content. The array's key
    # and second element are a random sentinel, so the input cannot close the wrapper itself.
    sentinel = f"seal{uuid.uuid4().hex}"
    wrapped = F.concat(
        F.lit(f'{{"{sentinel}":['), F.col(input_col), F.lit(f',["{sentinel}"]]}}')
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
    parse_result = F.from_json(
        wrapped, f"{sentinel} array<{shape}>, corrupt string", options
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the text.
    parsed_df = df.withColumn(output_col, F.explode(F.array(parse_result)))
    elements = F.col(output_col)[sentinel]
    corrupt_record = F.col(output_col)["corrupt"]
    has_sentinel = F.get(elements, 1).try_cast("array<string>") == F.lit([sentinel])
    return parsed_df.withColumn(
        output_col, F.when(corrupt_record.isNull() & has_sentinel, F.get(elements, 0))
    )


def member(value: Column, path: str) -> Column:
    """Extract the JSON value at a path such as `daily.sunrise[0]`, or null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def is_object(value: Column) -> Column:
    """Check whether a JSON value is an object. Never returns null."""
    return value.try_cast("struct<>").isNotNull()


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Strings return null, even numeric ones."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_text(value: Column) -> Column:
    """Return JSON strings unchanged and serialize other non-null values as JSON."""
    return value.try_cast("string")


def cast_json_value(value: Column, data_type: str) -> Column:
    """Cast a JSON value to `double`, `boolean` or `string`."""
    return {"double": as_number, "boolean": as_boolean, "string": as_text}[data_type](
        value
    )


def infer_column_type(value: Column) -> Column:
    """Infer the column type name for a non-null JSON value."""
    return (
        F.when(as_number(value).isNotNull(), "double")
        .when(as_boolean(value).isNotNull(), "boolean")
        .otherwise("string")
    )
