"""Project nested records onto selected fields while preserving their structure.

A selection looks like ``id, agents: computers { name, executors { job } }``. Braces select fields of a struct,
including structs in arrays or map values, and ``new: old`` renames a field. A selection compiles to one projection
and a pruned read schema, because Spark does not prune array element fields once a higher-order function is applied.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

_NAME_PATTERN = r"[^\s,:{}]++"
_TOKEN_PATTERN = re.compile(
    rf"[\s,]*+(?:(?:(?P<name>{_NAME_PATTERN})\s*:\s*)?(?P<source>{_NAME_PATTERN})(?P<opens>\s*\{{)?|(?P<other>.))"
)


class SelectedField(NamedTuple):
    """A ``source`` field aliased as ``name``. ``inside`` lists the subfields to keep, or is ``None`` to keep all."""

    name: str
    source: str
    inside: Sequence[SelectedField] | None = None


Selection = str | Sequence[SelectedField]


def parse_selection(selection: Selection) -> Sequence[SelectedField]:
    """Parse a selection string into selected fields. Commas are treated as whitespace."""
    if not isinstance(selection, str):
        return selection
    stack: list[list[SelectedField]] = [[]]
    for token in _TOKEN_PATTERN.finditer(selection):
        if token["source"]:
            selected = SelectedField(
                token["name"] or token["source"],
                token["source"],
                [] if token["opens"] else None,
            )
            stack[-1].append(selected)
            if token["opens"]:
                stack.append(selected.inside)
        elif token["other"] == "}" and len(stack) > 1:
            stack.pop()
        else:
            raise ValueError(
                f"unexpected {token['other']!r} at character {token.end()} of the selection"
            )
    if len(stack) > 1:
        raise ValueError("the selection leaves a brace open")
    return stack[0]


def _prune_schema(
    data_type: DataType, selected_fields: Sequence[SelectedField] | None
) -> DataType:
    if selected_fields is None:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, selected_fields))
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType, _prune_schema(data_type.valueType, selected_fields)
        )
    fields = []
    for field in data_type:
        if subselections := [
            selected.inside
            for selected in selected_fields
            if selected.source == field.name
        ]:
            subfields = (
                None
                if None in subselections
                else [
                    selected
                    for subselection in subselections
                    for selected in subselection
                ]
            )
            fields.append(
                StructField(field.name, _prune_schema(field.dataType, subfields))
            )
    return StructType(fields)


def _validate_selection(
    data_type: DataType,
    selected_fields: Sequence[SelectedField],
    path: Sequence[str] = (),
) -> None:
    while isinstance(data_type, ArrayType | MapType):
        data_type = (
            data_type.elementType
            if isinstance(data_type, ArrayType)
            else data_type.valueType
        )
    if not isinstance(data_type, StructType):
        raise ValueError(f"{'.'.join(path)} has no fields to choose from")
    if not selected_fields:
        raise ValueError(f"nothing is chosen of {'.'.join(path) or 'the table'}")
    for index, (name, source, subfields) in enumerate(selected_fields):
        if source not in data_type.names:
            raise ValueError(
                f"unknown field {'.'.join([*path, source])}; there are {', '.join(data_type.names)}"
            )
        if any(previous.name == name for previous in selected_fields[:index]):
            raise ValueError(f"two fields would be named {'.'.join([*path, name])}")
        if subfields is not None:
            _validate_selection(data_type[source].dataType, subfields, [*path, source])


def _cut(
    value: Column, data_type: DataType, selected_fields: Sequence[SelectedField] | None
) -> Column:
    if selected_fields is None:
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cut(element, data_type.elementType, selected_fields)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value,
            lambda _, map_value: _cut(map_value, data_type.valueType, selected_fields),
        )
    fields = (
        _cut(value[source], data_type[source].dataType, subfields).alias(name)
        for name, source, subfields in selected_fields
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def select_nested(df: DataFrame, selection: Selection) -> DataFrame:
    """Return only the selected fields, in selection order at every depth. Nulls and empty arrays are preserved.

    Names are case-sensitive. Raises ``ValueError`` with the offending path if the selection does not match the schema.
    """
    selected_fields = parse_selection(selection)
    _validate_selection(df.schema, selected_fields)
    return df.select(
        *(
            _cut(
                F.col(f"`{source.replace('`', '``')}`"),
                df.schema[source].dataType,
                subfields,
            ).alias(name)
            for name, source, subfields in selected_fields
        )
    )


def read_selection(spark: SparkSession, path: str, selection: Selection) -> DataFrame:
    """Apply :func:`select_nested` to a Parquet table, reading only the selected leaf columns."""
    schema = spark.read.parquet(path).schema
    selected_fields = parse_selection(selection)
    _validate_selection(schema, selected_fields)
    return select_nested(
        spark.read.schema(_prune_schema(schema, selected_fields)).parquet(path),
        selected_fields,
    )
