"""Parse JSON, CSV and XML text into typed columns without failing on malformed records."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import json_values
from signalyard.functions.columns import all_of, bind_once, is_true
from signalyard.functions.times import iso_timestamp

CORRUPT_RECORD_COLUMN = "_corrupt"
CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_VARIANT_CONVERTERS = {
    "string": json_values.as_string,
    "bigint": json_values.as_integer,
    "double": json_values.as_number,
    "boolean": json_values.as_boolean,
    "variant": lambda value: value,
}
# Randomized JSON key, so that input data cannot spoof the sentinel.
_SENTINEL = f"seal{secrets.token_hex(8)}"
_NON_STRING_JSON_PATTERN = (
    r'\A(?:["\[{]|(?:true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)\z)'
)

_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)

_XML_MISC = r"(?>\s+|(?s:<!--.*?-->|<\?.*?\?>))*+"
_XML_PROLOG = rf"\A\ufeff?(?:<\?xml\s[^>]*>)?(?:{_XML_MISC}<!DOCTYPE[^>\[]*>)?"


@dataclass(frozen=True)
class JsonField:
    """The path and expected type of a value in a JSON object. Missing or mistyped values parse as null."""

    path: tuple[str, ...]
    data_type: str
    convert: Callable[[Column], Column] = lambda value: value


def string(*path: str) -> JsonField:
    return JsonField(path, "string")


def integer(*path: str) -> JsonField:
    return JsonField(path, "bigint")


def int32(*path: str) -> JsonField:
    return JsonField(path, "bigint", lambda value: value.try_cast("int"))


def number(*path: str) -> JsonField:
    return JsonField(path, "double")


def boolean(*path: str) -> JsonField:
    return JsonField(path, "boolean")


def timestamp(*path: str) -> JsonField:
    return JsonField(path, "string", iso_timestamp)


def variant_array(*path: str) -> JsonField:
    """Define an array field whose elements remain variants."""
    return JsonField(path, "variant", json_values.as_list)


def variant_field(*path: str) -> JsonField:
    """Define a variant field. Unlike other field types, it distinguishes a missing key from a JSON null."""
    return JsonField(path, "variant")


def _struct(columns: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in columns.items()))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so later filters do not recompute them.

    Catalyst inlines a projected expression into each filter it pushes down, but stops at a generator.
    """
    return df.select("*", F.inline(F.array(_struct(columns))))


def _parse_complete_json(
    text: Column, schema: str | None, callback: Callable[[Column, Column], Column]
) -> Column:
    """Parse ``text`` as a struct with ``schema`` (a variant if None) and return ``callback(is_complete, value)``.

    Spark's parser stops after the first value, so the text is wrapped in an array that ends with a sentinel.
    Any trailing content causes a syntax error, adds an element, or pushes the sentinel out of the array.
    """

    def unwrap(parsed: Column) -> Column:
        value = F.get(parsed[_SENTINEL], 0)
        last = F.get(parsed[_SENTINEL], 1)
        sentinel = (
            json_values.member(last, _SENTINEL) if schema is None else last[_SENTINEL]
        )
        return callback(
            parsed[CORRUPT_RECORD_COLUMN].isNull()
            & sentinel.isNotNull()
            & (F.size(parsed[_SENTINEL]) == 2),
            value,
        )

    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    value_type = (
        "variant" if schema is None else f"struct<{schema}, {_SENTINEL}: boolean>"
    )
    return bind_once(
        F.from_json(
            wrapped,
            f"{_SENTINEL} array<{value_type}>, {CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _may_be_object(text: Column) -> Column:
    """Cheaply rule out text that cannot be a JSON object, avoiding the parser's slow exception path."""
    return text.endswith("}") | F.btrim(text, F.lit(" \t\r\n")).endswith("}")


def _build_nested_schema(leaves: Iterable[tuple[Sequence[str], str]]) -> str:
    """Build the DDL field list of a nested struct from ``(path, type)`` leaves."""
    children_by_name: dict[str, list] = {}
    for path, data_type in leaves:
        children_by_name.setdefault(path[0], []).append((path[1:], data_type))

    def build_type(children: list) -> str:
        subpath, data_type = children[0]
        return f"struct<{_build_nested_schema(children)}>" if subpath else data_type

    return ", ".join(
        f"`{name}`: {build_type(children)}"
        for name, children in children_by_name.items()
    )


@dataclass(frozen=True)
class _JsonParseStrategy:
    """Parses fields as their declared types, except top-level keys in ``variants``, which are read as variants."""

    fields: Mapping[str, JsonField]
    variants: Collection[str]

    def member_types(self) -> str:
        return _build_nested_schema(
            (
                (field.path[:1], "variant")
                if field.path[0] in self.variants
                else (field.path, field.data_type)
            )
            for field in self.fields.values()
        )

    def values(self, parsed: Column) -> dict[str, Column]:
        return {name: self._value(parsed, field) for name, field in self.fields.items()}

    def _value(self, parsed: Column, field: JsonField) -> Column:
        root_key, *subpath = field.path
        if root_key in self.variants:
            return _VARIANT_CONVERTERS[field.data_type](
                reduce(json_values.member, subpath, parsed[root_key])
            )
        return reduce(Column.getField, subpath, parsed[root_key])


def with_json_fields(
    df: DataFrame, text_col: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Add one column per field, plus ``is_json``, which is true if ``text_col`` is exactly one JSON object.

    The fast path parses directly into the target types and skips all other keys. It fails on a mistyped
    number and would coerce ``5`` to ``"5"``, so rows where either may have happened are reparsed as
    variants, which preserve the JSON type but are slower.
    """
    source = F.col(text_col)
    paths = [field.path for field in fields.values()]
    overlapping_roots = {
        path[0] for path, other in permutations(paths, 2) if other[: len(path)] == path
    }
    fast = _JsonParseStrategy(fields, overlapping_roots)
    exact = _JsonParseStrategy(fields, {path[0] for path in paths})

    def extract_exact(is_complete: Column, parsed: Column) -> Column:
        return F.when(is_complete, _struct(exact.values(parsed)))

    def extract_with_fallback(is_complete: Column, parsed: Column) -> Column:
        values = fast.values(parsed)
        string_values = (
            values[name]
            for name, field in fields.items()
            if field.data_type == "string"
        )
        is_unambiguous = is_complete & all_of(
            ~is_true(value.rlike(_NON_STRING_JSON_PATTERN)) for value in string_values
        )
        return F.when(is_unambiguous, _struct(values)).otherwise(
            _parse_complete_json(source, exact.member_types(), extract_exact)
        )

    def convert_fields(values: Column) -> Column:
        columns = {name: field.convert(values[name]) for name, field in fields.items()}
        return _struct({"is_json": values.isNotNull(), **columns})

    extracted = F.when(
        _may_be_object(source),
        _parse_complete_json(source, fast.member_types(), extract_with_fallback),
    )
    return with_pushdown_barrier(
        df, _parsed=bind_once(extracted, convert_fields)
    ).select(*df.columns, "_parsed.*")


def parse_json_objects(
    df: DataFrame, text_col: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Keep the rows where ``text_col`` is a JSON object and add one column per field."""
    return with_json_fields(df, text_col, fields).filter("is_json").drop("is_json")


def parse_json_members(df: DataFrame, text_col: str) -> DataFrame:
    """Keep the rows where ``text_col`` is a JSON object and add its contents as the map column ``members``."""
    source = F.col(text_col)
    members = _parse_complete_json(
        source,
        None,
        lambda is_complete, value: F.when(
            is_complete, json_values.parse_json_object(value)
        ),
    )
    return with_pushdown_barrier(
        df, members=F.when(_may_be_object(source), members)
    ).filter(F.isnotnull("members"))


def with_csv_fields(
    df: DataFrame, text_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse the CSV line in ``text_col`` into untrimmed string columns, with empty fields as null.

    ``is_complete`` is true if the line has exactly the expected number of fields and no unclosed quotes.
    """
    schema = ", ".join(
        f"`{name}` string" for name in [*field_names, CORRUPT_RECORD_COLUMN]
    )
    line = F.col(text_col)
    parsed_df = with_pushdown_barrier(df, _parsed=F.from_csv(line, schema, CSV_OPTIONS))
    is_complete = (
        F.isnull(f"_parsed.{CORRUPT_RECORD_COLUMN}")
        & (line != "")
        & ~line.rlike(_UNCLOSED_QUOTE)
    )
    fields = {name: F.col("_parsed")[name] for name in field_names}
    return parsed_df.withColumns({**fields, "is_complete": is_true(is_complete)}).drop(
        "_parsed"
    )


def with_xml_root(df: DataFrame, text_col: str, root: str, root_type: str) -> DataFrame:
    """Parse the XML in ``text_col`` into column ``root``, or null unless it is one well-formed ``root`` element.

    Spark's parser neither validates the root tag nor reads past its end, so the document is parsed
    inside a wrapper element to detect any content outside the root.
    """
    body = F.regexp_replace(text_col, _XML_PROLOG, "")
    wrapped = F.concat(F.lit("<document>"), body, F.lit("</document>"))
    schema = f"`{root}` array<{root_type}>, {CORRUPT_RECORD_COLUMN} string"
    parsed_df = with_pushdown_barrier(
        df,
        _parsed=F.from_xml(
            wrapped, schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
        ),
    )
    open_pattern = rf"\A{_XML_MISC}<{root}[\s/>]"
    close_pattern = rf"(?:</{root}\s*>|<{root}[^<]*/>){_XML_MISC}\z"
    elements = F.col("_parsed")[root]
    is_complete = (
        F.isnull(f"_parsed.{CORRUPT_RECORD_COLUMN}")
        & (F.size(elements) == 1)
        & body.rlike(open_pattern)
        & body.rlike(close_pattern)
    )
    return parsed_df.withColumn(root, F.when(is_complete, F.get(elements, 0))).drop(
        "_parsed"
    )
