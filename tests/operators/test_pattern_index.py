"""Tests for the regex pattern index, using synthetic log lines and patterns."""

import random
import re

import pytest
from pyspark.sql import functions as F

from signalyard.functions.required_text import required_texts
from signalyard.operators.pattern_index import PatternIndex, is_valid_regex
from tests.support import assert_rows_equal, make_df, physical_plan, rows


def make_rule_and_line_dfs(spark, patterns, lines):
    rules_df = make_df(spark, "pattern string", [(pattern,) for pattern in patterns])
    return rules_df, make_df(spark, "line_no long, line string", enumerate(lines))


@pytest.mark.parametrize(
    ("pattern", "required"),
    [
        (r"disk \d+ full", [["disk "], [" full"]]),
        (r"(?i)^colou?r [12]\b", [["color 1", "color 2", "colour 1", "colour 2"]]),
        (r"(denied|time.*out)+x{0,2}", [["denied", "time"]]),
        (r"(?<!no )\Qa.b\E*\x41\t\.", [["a."], ["A\t."]]),
        (r"(?<word>ab)\k<word>[^]x]", [["ab"]]),
        (r"error|\d+", []),
        (r"[0-9]{3}\W", []),
        (r"(?x) spaced out", []),
        (r"(?iu)straße", []),
        (r"[a[b]]c", []),
        (r"open(", []),
        (r"shut)", []),
    ],
)
def test_extracts_required_literals_from_pattern(pattern, required):
    assert required_texts(pattern) == required


@pytest.mark.parametrize("plan", ["spark", "as_if_large"])
def test_index_agrees_with_jvm_regex_on_random_patterns(spark, request, plan):
    request.getfixturevalue(plan)
    rng = random.Random(0)
    literals = ["a", "b", "ab", "B", "abba", "Σ", "İ", "𝄞", "-", "]", " "]
    regex_tokens = r". \. \w \b ^ $ | | ( ( ) ) (?: (?i) (?x) (?iu) (?= (?! (?> ? ? * + {0} {2} {0,1}".split()
    regex_tokens += r"[ab] [^a] [a-b] []a] [a[b]] [a&&b] \Q \E \1 \x61 \0141 \p{L} \pL \cA \h".split()
    patterns = {
        "".join(rng.choices(literals * 4 + regex_tokens, k=rng.randint(0, 7)))
        for _ in range(2500)
    }
    lines = [
        "".join(
            rng.choices([*literals, "A", "σ", "ς", ".", "\n"], k=rng.randint(0, 14))
        )
        for _ in range(120)
    ]
    rules_df, lines_df = make_rule_and_line_dfs(
        spark, [*patterns, None], [*lines, None]
    )
    valid_rules_df = make_df(
        spark, "pattern string", rows(rules_df.filter(is_valid_regex("pattern")))
    )
    expected = rows(
        lines_df.join(valid_rules_df, F.regexp_like("line", "pattern")),
        "line_no",
        "pattern",
    )
    actual = rows(
        PatternIndex.build(rules_df, lines_df, "line").matches(
            lines_df, ["line_no"], "line"
        )
    )
    assert (
        sorted(actual) == sorted(expected)
        and len({pattern for _, pattern in expected}) > 500
    )


def test_10k_patterns_match_brute_force_with_few_candidates_per_line(spark):
    templates = [
        r'"user-%d".*"status":[45]',
        r"(?i)error.*took %dms",
        r"(Denied|Refused) to role-%d\b",
    ]
    patterns = [
        *(templates[i % 3] % i for i in range(9998)),
        r"[0-9]{3}\W[0-9]{4}",
        r"^\W",
    ]
    rng = random.Random(1)
    lines = [
        f'{rng.choice(["ERROR", "info", "!"])} "user-{rng.randrange(12_000)}" "status":{rng.randint(2, 5)}00 '
        f"Denied to role-{rng.randrange(12_000)} took {rng.randrange(12_000)}ms{rng.choice(['', ' 555-0100'])}"
        for _ in range(300)
    ]
    matchers = [(pattern, re.compile(pattern).search) for pattern in patterns]
    rules_df, lines_df = make_rule_and_line_dfs(spark, patterns, lines)
    index = PatternIndex.build(rules_df, lines_df, "line")
    result_df = index.matches(lines_df, ["line_no"], "line")
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("NestedLoop", "Cartesian", "Python")
    )
    assert_rows_equal(
        result_df,
        [
            (line_no, pattern)
            for pattern, search in matchers
            for line_no, line in enumerate(lines)
            if search(line)
        ],
    )
    assert index.candidates(lines_df, ["line_no"], "line").count() < 10 * len(lines)


@pytest.mark.parametrize(("patterns", "lines"), [([], ["a"]), (["a"], [])])
def test_empty_patterns_or_lines_return_no_matches(spark, patterns, lines):
    rules_df, lines_df = make_rule_and_line_dfs(spark, patterns, lines)
    assert (
        rows(
            PatternIndex.build(rules_df, lines_df, "line").matches(
                lines_df, ["line_no"], "line"
            )
        )
        == []
    )
