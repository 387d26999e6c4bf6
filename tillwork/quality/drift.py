"""Detect schema drift between the JSON feed and the declared source schema.

A load silently drops fields missing from the schema and nulls out fields with a mismatched type.
This module profiles values at any depth by expanding each line's objects and arrays level by level.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from tillwork import schemas
from tillwork.operators.joins import union_all
from tillwork.sources.feed import PARSER_SETTINGS, with_json_document
from tillwork.sources.scratch import materialize, supersede
from tillwork.sources.settings import default_settings

_LEVELS_PER_PASS = 32


def feed_schema_drift(
    lines: DataFrame, schema: str = schemas.EVENT_SCHEMA
) -> DataFrame:
    """Return counts and first/last seen times per ``path`` and ``json_type`` in JSON object lines.

    Paths look like ``items[].price``. The ``status`` is ``unknown`` if the path is not in the
    schema, ``mismatch`` if the declared type differs, and ``ok`` otherwise. Nulls are ignored, and
    if an object has duplicate keys, the last value is used.
    """
    # Emit each line's fields both as-is and deduplicated, so neither count needs a large shuffle.
    stack_expr = (
        "stack(2, fields, true, array_distinct(fields), false) AS (fields, per_value)"
    )
    stacked = _extract_json_fields(lines).selectExpr("received_at", stack_expr)
    counts = (
        stacked.withColumn("field", F.explode("fields"))
        .groupBy("field")
        .agg(
            F.count_if("per_value").alias("value_count"),
            F.count_if(~F.col("per_value")).alias("line_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )

    declared = [
        pair
        for f in StructType.fromDDL(schema)
        for pair in _walk_declared_fields(f.name, f.dataType)
    ]
    json_type, path = (F.split("field", " ", 2)[index] for index in (0, 1))
    status = (
        F.when(F.col("field").isin([" ".join(field) for field in declared]), "ok")
        .when(path.isin([declared_path for _, declared_path in declared]), "mismatch")
        .otherwise("unknown")
    )
    classified = counts.withColumns(
        {"path": path, "json_type": json_type, "status": status}
    )
    return classified.select("path", "json_type", "status", *counts.columns[1:])


def _extract_json_fields(lines: DataFrame) -> DataFrame:
    """Return each line's ``received_at`` and a ``fields`` array of its values' types and paths."""
    top_level = _object_members(F.lit(None).cast("string"), F.col("document"))
    initial_state = {"fields": F.array().cast("array<string>"), "unread": top_level}
    with default_settings(lines.sparkSession, PARSER_SETTINGS):
        first_pass = materialize(
            _expand_nested_levels(with_json_document(lines).withColumns(initial_state))
        )
    has_unread = F.array_size("unread") > 0
    deeply_nested = materialize(first_pass.filter(has_unread))
    while not deeply_nested.filter(has_unread).isEmpty():
        deeply_nested = supersede(deeply_nested, _expand_nested_levels(deeply_nested))
    return union_all([first_pass.filter(~has_unread), deeply_nested])


def _expand_nested_levels(lines: DataFrame) -> DataFrame:
    """Traverse up to ``_LEVELS_PER_PASS`` levels of ``unread`` nodes, adding them to ``fields``."""

    def describe_node(node: Column) -> Column:
        return F.concat(_json_type(node["value"]), F.lit(" "), node["path"])

    def get_children(node: Column) -> Column:
        path, value = node["path"], node["value"]
        return F.coalesce(
            _object_members(path, value), _array_elements(path, value), F.array()
        )

    def expand_level(state: Column, _: Column) -> Column:
        fields = F.concat(
            state["fields"],
            F.array_compact(F.transform(state["unread"], describe_node)),
        )
        unread = F.flatten(F.transform(state["unread"], get_children))
        next_state = F.struct(fields.alias("fields"), unread.alias("unread"))
        return F.when(F.array_size(state["unread"]) > 0, next_state).otherwise(state)

    levels = F.sequence(F.lit(1), F.lit(_LEVELS_PER_PASS))
    final_state = F.aggregate(levels, F.struct("fields", "unread"), expand_level)
    return lines.select("received_at", F.inline(F.array(final_state)))


def _object_members(path: Column, value: Column) -> Column:
    """Return a JSON object's members with their paths, or null if the value is not an object."""
    entries = F.map_entries(value.try_cast("map<string, variant>"))
    return F.transform(
        entries, lambda e: _json_node(F.concat_ws(".", path, e["key"]), e["value"])
    )


def _array_elements(path: Column, value: Column) -> Column:
    """Return a JSON array's elements with their path, or null if the value is not an array."""
    element_path = F.concat(path, F.lit("[]"))
    return F.transform(
        value.try_cast("array<variant>"),
        lambda element: _json_node(element_path, element),
    )


def _json_node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or null for a JSON null."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return F.nullif(
        F.regexp_replace(type_name, "^(bigint|decimal|double).*", "number"),
        F.lit("void"),
    )


def _walk_declared_fields(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    """Yield the JSON type and path of a declared field and all of its nested fields."""
    if isinstance(data_type, StructType):
        yield "object", path
        for field in data_type:
            yield from _walk_declared_fields(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        yield "array", path
        yield from _walk_declared_fields(f"{path}[]", data_type.elementType)
    else:
        yield (
            "number" if isinstance(data_type, NumericType) else data_type.typeName()
        ), path
