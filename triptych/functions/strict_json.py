"""Strict, typed parsing of JSON objects, built on ``from_json``.

``from_json`` alone is too permissive for validation: it ignores text after the closing brace and
coerces numbers to strings. It also discards too much: a type mismatch in one array element can null
out the fields that follow it. `parse_object` fixes both problems.

The conversions are built as SQL strings because a nested schema would otherwise require thousands of
JVM calls per micro-batch.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_error_')"
# Random suffixes prevent input documents from spoofing these keys.
_ITEMS, _END_MARKER = (f"{name}_{uuid4().hex[:8]}" for name in ("items", "end"))


def parse_object(column: str, schema: str) -> Column:
    """Parse a string column into a ``schema`` struct, returning null unless it is exactly one valid JSON object.

    At any depth, a missing or mistyped value becomes null without affecting other fields; values are
    never coerced. A ``variant`` field accepts any value and is SQL null only if its key is absent.

    For duplicate keys, the last value is used. For nested keys in a document that also has a type
    mismatch, this requires the session setting ``spark.sql.variant.allowDuplicateKeys``.
    """
    target_schema = StructType.fromDDL(schema)
    # Nearly all documents match the schema. Only the rest fall back to the slower untyped parse.
    typed_expr = _parse_json_expr(
        column, _replace_strings_with_variants(target_schema), target_schema
    )
    untyped_expr = _parse_json_expr(
        column, _to_shallow_type(target_schema), target_schema
    )
    return expr(f"coalesce({typed_expr}, {untyped_expr})")


def cast_variant_strict(column: str, target_type: DataType) -> Column:
    """Cast a variant column to ``target_type``, or null if its JSON type differs. Any number is a valid double."""
    return expr(_convert_variants(column, VariantType(), target_type))


def to_json_with_nulls(*fields: Column | str) -> Column:
    """Serialize fields as a JSON object, including fields whose value is null."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _parse_json_expr(
    column: str, read_schema: StructType, target_schema: StructType
) -> str:
    """Build SQL that parses a column with ``read_schema`` and converts it to ``target_schema``, or null on error.

    The input is wrapped as the first element of an array whose second element is an end marker. The
    marker is in that position only if the input is one complete value with no trailing content.
    """
    item_schema = StructType(list(read_schema)).add(_END_MARKER, "boolean")
    wrapped_expr = (
        f"""concat('{{"{_ITEMS}":[', {column}, ',{{"{_END_MARKER}":true}}]}}')"""
    )
    parsed_expr = f"from_json({wrapped_expr}, '{_ITEMS} array<{item_schema.simpleString()}>, _error_ string', {_STRICT_JSON_OPTIONS})"
    is_valid_expr = f"doc._error_ IS NULL AND size(doc.{_ITEMS}) = 2 AND get(doc.{_ITEMS}, 1).{_END_MARKER}"
    return _let(
        "doc",
        parsed_expr,
        f"if({is_valid_expr}, {_convert_variants(f'get(doc.{_ITEMS}, 0)', item_schema, target_schema)}, NULL)",
    )


def _let(name: str, value_expr: str, body_expr: str) -> str:
    """Build a SQL let-binding that evaluates ``value_expr`` once and exposes it to ``body_expr`` as ``name``."""
    return f"transform(array({value_expr}), {name} -> {body_expr})[0]"


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve each value's original JSON type."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _replace_strings_with_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            StringType(), _replace_strings_with_variants(data_type.valueType)
        )
    return VariantType() if isinstance(data_type, StringType) else data_type


def _to_shallow_type(data_type: StructType | ArrayType | MapType) -> DataType:
    """Keep the top level of a complex type and replace its nested types with variants."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(name, VariantType()) for name in data_type.names]
        )
    return (
        ArrayType(VariantType())
        if isinstance(data_type, ArrayType)
        else MapType(StringType(), VariantType())
    )


def _convert_variants(
    value_expr: str, source_type: DataType, target_type: DataType
) -> str:
    """Build SQL that casts the variants in ``value_expr`` to their target types, or null on a type mismatch."""
    if source_type == target_type:
        return value_expr
    if isinstance(source_type, StructType):
        field_exprs = [
            f"'{f.name}', {_convert_variants(f'{value_expr}.`{f.name}`', source_type[f.name].dataType, f.dataType)}"
            for f in target_type
        ]
        return f"if({value_expr} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
    if isinstance(source_type, ArrayType):
        return f"transform({value_expr}, item -> {_convert_variants('item', source_type.elementType, target_type.elementType)})"
    if isinstance(source_type, MapType):
        item_expr = _convert_variants(
            "item", source_type.valueType, target_type.valueType
        )
        return f"transform_values({_deduplicate_map_keys(value_expr)}, (key, item) -> {item_expr})"
    if isinstance(target_type, StructType | ArrayType | MapType):
        shallow_type = _to_shallow_type(target_type)
        return _let(
            "opened",
            f"try_cast({value_expr} AS {shallow_type.simpleString()})",
            _convert_variants("opened", shallow_type, target_type),
        )
    sql_type = target_type.simpleString().upper()
    type_predicate = (
        "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
        if isinstance(target_type, DoubleType)
        else f"= '{sql_type}'"
    )
    return f"if(schema_of_variant({value_expr}) {type_predicate}, try_cast({value_expr} AS {sql_type}), NULL)"


def _deduplicate_map_keys(map_expr: str) -> str:
    """Build SQL that keeps the last entry for each map key, since ``from_json`` retains duplicate keys."""
    keys_expr = f"array_distinct(map_keys({map_expr}))"
    values_expr = f"transform({keys_expr}, name -> element_at(filter(map_entries({map_expr}), e -> e.key = name), -1).value)"
    return f"if(size({keys_expr}) < size({map_expr}), map_from_arrays({keys_expr}, {values_expr}), {map_expr})"
