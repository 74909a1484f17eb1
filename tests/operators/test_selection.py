import re

import pytest

from signalyard.operators.selection import (
    SelectedField,
    parse_selection,
    read_selection,
    select_nested,
)
from signalyard.session import overridden
from tests.support import make_df, physical_plan, rows

USERS_SCHEMA = """
    id int, `e.mail` string, home struct<city: string, zip: string>,
    posts array<struct<title: string, body: string,
                       votes: map<string, array<array<struct<by: string, up: boolean>>>>>>"""

# Synthetic user records.
VOTES = [("x", [[("kim", True), None], [], None]), ("y", None)]
RECORDS = [
    (1, "a", ("Oslo", "1"), [("t", "b", VOTES), None, (None, "b", [])]),
    (2, None, (None, "2"), []),
    (3, "c", None, None),
]

SELECTION = "posts { by_day: votes { up }, title } mail: e.mail, home { city }, post: home { zip }"


def test_parses_selection_into_nested_fields():
    assert parse_selection(" a,, b : c{d{e}f} ,\n") == [
        SelectedField("a", "a"),
        SelectedField(
            "b",
            "c",
            [
                SelectedField("d", "d", [SelectedField("e", "e")]),
                SelectedField("f", "f"),
            ],
        ),
    ]


def test_selection_preserves_nested_structure_and_prunes_read_schema(spark, out):
    make_df(spark, USERS_SCHEMA, RECORDS).coalesce(1).write.parquet(out)
    result_df = read_selection(spark, out, SELECTION)
    assert rows(result_df) == [
        (
            [
                ([("x", [[{"up": True}, None], [], None]), ("y", None)], "t"),
                None,
                ([], None),
            ],
            "a",
            ("Oslo",),
            ("1",),
        ),
        ([], None, (None,), ("2",)),
        (None, "c", None, None),
    ]
    assert rows(select_nested(spark.read.parquet(out), SELECTION)) == rows(result_df)
    assert (
        result_df.dtypes[0][1]
        == "array<struct<by_day:map<string,array<array<struct<up:boolean>>>>,title:string>>"
    )
    with overridden(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = physical_plan(read_selection(spark, out, SELECTION))
    assert "up:boolean" in plan and not re.search("body|by:string|Exchange", plan)


@pytest.mark.parametrize(
    ("selection", "fault"),
    [
        (
            "posts { votes { down } }",
            "unknown field posts.votes.down; there are by, up",
        ),
        ("ID", "unknown field ID"),
        ("home { city { name } }", "home.city has no fields"),
        ("home { }", "nothing is chosen of home"),
        ("", "nothing is chosen of the table"),
        ("home { city, city: zip }", "two fields would be named home.city"),
        ("home { city", "leaves a brace open"),
        ("id }", "unexpected '}' at character 4"),
        ("new: ", "unexpected ':'"),
    ],
)
def test_rejects_invalid_selection_with_descriptive_error(spark, selection, fault):
    with pytest.raises(ValueError, match=re.escape(fault)):
        select_nested(make_df(spark, USERS_SCHEMA, []), selection)
