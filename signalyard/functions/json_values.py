"""Typed accessors for JSON values stored in ``variant`` columns.

Types are never coerced: reading ``"5"`` as a number or ``5`` as a string returns null. A missing
field is SQL null, whereas a JSON ``null`` is a value of type ``null``.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, bind_once, first_matching_label


def _cast(value: ColumnOrName, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def member(value: ColumnOrName, name: str) -> Column:
    """Return the field ``name`` of a JSON object, or null if it is missing or ``value`` is not an object."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name, or SQL null if the value is missing.

    The type is one of ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``.
    """
    return bind_once(
        F.schema_of_variant(value),
        lambda schema: first_matching_label(
            {
                "string": schema == "STRING",
                "boolean": schema == "BOOLEAN",
                "null": schema == "VOID",
                "array": schema.startswith("ARRAY"),
                "object": schema.startswith("OBJECT"),
                "number": schema.isNotNull(),
            }
        ),
    )


def as_string(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", _cast(value, "string"))


def as_integer(value: ColumnOrName) -> Column:
    """Return the value if it is a 64-bit integer written without a fraction or exponent, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", _cast(value, "bigint"))


def as_number(value: ColumnOrName) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), _cast(value, "double")
    )


def as_boolean(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", _cast(value, "boolean"))


def as_list(value: ColumnOrName) -> Column:
    """Return the value as an array of variants if it is a JSON array, otherwise null."""
    return _cast(value, "array<variant>")


def parse_json_object(value: ColumnOrName) -> Column:
    """Return the value as a map of field names to variants if it is a JSON object, otherwise null."""
    return _cast(value, "map<string,variant>")


def to_string_array(value: ColumnOrName) -> Column:
    """Normalize a JSON string or array to an array of its strings. Any other value yields an empty array."""
    return F.array_compact(
        F.transform(F.coalesce(as_list(value), F.array(value)), as_string)
    )


def replace_json_fields(document: ColumnOrName, replacements: ColumnOrName) -> Column:
    """Replace top-level field values in a JSON object string, leaving all other bytes unchanged.

    ``replacements`` maps field names to JSON text. This uses a Python UDF because Spark's built-in
    JSON writers would reorder fields and reformat numbers.
    """

    @F.udf("string", useArrow=True)
    def splice(text: str | None, new_values: dict[str, str]) -> str | None:
        if text is None:
            return None
        decode = json.JSONDecoder().raw_decode
        match_separators = re.compile(r"[\s,:]*").match
        parts, last_end = [], 0
        pos = match_separators(text, text.index("{") + 1).end()
        while text[pos] != "}":
            name, pos = decode(text, pos)
            start = match_separators(text, pos).end()
            end = decode(text, start)[1]
            if name in new_values:
                parts += [text[last_end:start], new_values[name]]
                last_end = end
            pos = match_separators(text, end).end()
        return "".join(parts) + text[last_end:]

    return splice(document, replacements)
