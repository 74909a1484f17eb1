"""Tests for JSON, CSV and XML parsing. The malformed inputs are synthetic."""

from signalyard.operators import parsing
from tests.support import make_df, physical_plan, rows


def texts(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


def test_json_must_be_single_complete_object(spark):
    valid = ['{"a":1}', ' {"b":[1,{}]}\n', "{}"]
    invalid = [
        None,
        "",
        "null",
        "17",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]}",
    ]
    invalid += [
        "{'a':1}",
        '{"b":NaN}',
        '{"a":1,}',
        '{"a":1}],"x":[{"b":2}',
        '{"a":1},{}]} {}',
    ]
    parsed_df = parsing.with_json_fields(
        texts(spark, valid + invalid), "text", {"a": parsing.integer("a")}
    )
    assert [
        text for text, is_json in rows(parsed_df, "text", "is_json") if is_json
    ] == valid
    assert [
        text
        for text, in rows(
            parsing.parse_json_members(texts(spark, valid + invalid), "text"), "text"
        )
    ] == valid


def test_values_are_never_coerced(spark):
    readers = (parsing.string, parsing.integer, parsing.number, parsing.boolean)
    fields = {reader.__name__: reader("v") for reader in readers}
    cases = {
        '"5"': ("5", None, None, None),
        '"true"': ("true", None, None, None),
        '"{}"': ("{}", None, None, None),
        '"NaN"': ("NaN", None, None, None),
        '""': ("", None, None, None),
        "5": (None, 5, 5.0, None),
        "-5": (None, -5, -5.0, None),
        "5.0": (None, None, 5.0, None),
        "5e0": (None, None, 5.0, None),
        "100000000000000000000": (None, None, 1e20, None),
        "true": (None, None, None, True),
        "null": (None, None, None, None),
        "[5]": (None, None, None, None),
        '{"v":5}': (None, None, None, None),
    }
    parsed_df = parsing.parse_json_objects(
        texts(spark, [f'{{"v":{value}}}' for value in cases]), "text", fields
    )
    assert rows(parsed_df, *fields) == list(cases.values())


def test_json_keys_match_exactly_and_last_duplicate_wins(spark):
    documents = [
        '{"A":{"b":1}}',
        '{"a":{"b":1},"a":{"b":2,"b":3}}',
        '{"a.b":4}',
        '{"a":"text"}',
    ]
    parsed_df = parsing.parse_json_objects(
        texts(spark, documents), "text", {"b": parsing.integer("a", "b")}
    )
    assert rows(parsed_df, "b") == [(None,), (3,), (None,), (None,)]


def test_filter_on_parsed_field_does_not_reparse_json(spark, data):
    events_df = spark.read.parquet(
        data.add_events("/app/shop", ["{}"]) + "/log_events.parquet"
    )
    parsed_df = parsing.parse_json_objects(
        events_df, "message", {"a": parsing.string("a"), "b": parsing.number("b")}
    )
    assert physical_plan(parsed_df.filter("a = 'x' AND b > 1")).count(
        "from_json"
    ) == physical_plan(parsed_df).count("from_json")


def test_csv_parsing_preserves_whitespace_and_flags_malformed_lines(spark):
    cases = {
        '1,"a, ""b""", c ': ("1", 'a, "b"', " c ", True),
        '1,,""': ("1", None, None, True),
        "1,a": ("1", "a", None, False),
        "1,a,b,c": ("1", "a", "b", False),
        '1,a,"b': ("1", "a", "b", False),
        "": (None, None, None, False),
    }
    parsed_df = parsing.with_csv_fields(texts(spark, cases), "text", ["a", "b", "c"])
    assert rows(parsed_df, "a", "b", "c", "is_complete") == list(cases.values())


def test_xml_must_be_well_formed_with_expected_root_element(spark):
    valid = [
        '<?xml version="1.0"?>\n<!-- c --><p xmlns="u"><a>x</a></p>\n',
        "<!DOCTYPE p><p><a>&#120;</a></p><!-- c -->",
    ]
    invalid = [
        None,
        "",
        "<p><a>x</a>",
        "<p><a>x</a></p> junk",
        "<q><a>x</a></q>",
        "<p><a>x</a></p><p/>",
        "<p>a & b</p>",
    ]
    parsed_df = parsing.with_xml_root(
        texts(spark, valid + invalid), "text", "p", "struct<a: string>"
    )
    assert rows(parsed_df, "p") == [(("x",),)] * len(valid) + [(None,)] * len(invalid)
