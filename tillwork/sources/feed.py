"""Strict parsing of JSON event lines that never raises on bad input.

``from_json`` cannot distinguish a truncated line from a type mismatch, and it accepts trailing
content. Lines are therefore parsed as variants and then cast to the declared schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tillwork import schemas

# Allow duplicate JSON keys, keeping the last value. Spark rejects them by default.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Variant types accepted for each declared Spark type.
_ACCEPTED_TYPE_PATTERNS = {
    "string": "^(STRING|BIGINT)",
    "long": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def with_json_document(lines_df: DataFrame) -> DataFrame:
    """Add ``document``: the ``payload`` as a variant if it is exactly one JSON value, else null."""
    # Use the payload's hash as a sentinel: it is the second element only without trailing content.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("document", "$[1]", "string") == sentinel
    document = F.when(is_single_value, F.try_variant_get("document", "$[0]", "variant"))
    return lines_df.withColumn("document", wrapped).withColumn("document", document)


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Parse ``payload`` into nested event columns and add a ``malformed`` flag.

    A line is malformed unless it is exactly one complete JSON object. A field that is missing or
    cannot be cast losslessly becomes null without affecting other fields. Strings are never cast
    to numbers, and only integers are cast to strings, since 123.450 would lose a digit.
    """
    event_schema = StructType.fromDDL(schemas.EVENT_SCHEMA)
    event = F.col("document").try_cast(_with_variant_leaves(event_schema))
    return (
        with_json_document(lines_df)
        .withColumn("_event", event)
        .select(
            *lines_df.columns,
            F.isnull("_event").alias("malformed"),
            *(
                _strict_cast(F.col("_event")[f.name], f.dataType).alias(f.name)
                for f in event_schema
            ),
        )
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    """Replace every leaf type with ``VariantType``, because a direct cast is too permissive."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def _strict_cast(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _strict_cast(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _strict_cast(element, data_type.elementType)
        )
    is_accepted = F.schema_of_variant(value).rlike(
        _ACCEPTED_TYPE_PATTERNS[data_type.typeName()]
    )
    return F.when(is_accepted, value.try_cast(data_type))
