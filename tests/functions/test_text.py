import random
from collections import Counter

from pyspark.sql import functions as F

from signalyard.functions import patterns, text
from signalyard.functions.json_values import replace_json_fields
from tests.support import evaluate_expression, make_df, rows


def test_words_split_on_unicode_whitespace(spark):
    assert evaluate_expression(spark, text.words("x"), ["a\u00a0b,\u2003c\n", " "]) == [
        ["a", "b,", "c"],
        [],
    ]


def test_tokens_are_lowercase_alphanumeric(spark):
    assert evaluate_expression(spark, text.tokens("x"), ["Größe_42, CAFÉ!", None]) == [
        ["größe", "42", "café"],
        [],
    ]


def test_upper_can_increase_string_length(spark):
    assert evaluate_expression(spark, text.upper("x"), ["straße"]) == ["STRASSE"]


def test_ngrams_overlap_and_are_empty_for_short_input(spark):
    actual = evaluate_expression(
        spark, text.ngrams(text.tokens("x"), 3), ["a b c d", "a b", ""]
    )
    assert actual == [["a b c", "b c d"], [], []]


def test_item_counts_and_multiset_intersection_match_counter(spark):
    rng = random.Random(1)
    pairs = [
        tuple(rng.choices("abcd", k=rng.randrange(9)) for _ in "lr") for _ in range(60)
    ]
    df = make_df(spark, "l array<string>, r array<string>", pairs)
    assert rows(
        df.select(
            text.count_items("l").alias("t"),
            text.multiset_intersection_size("l", "r").alias("o"),
        )
    ) == [
        (sorted(Counter(left).items()), (Counter(left) & Counter(right)).total())
        for left, right in pairs
    ]


def test_collapses_only_adjacent_whole_word_repeats(spark):
    texts = [" the the\tthe theme ", "a ab ab b a", "go " * 20_000]
    assert evaluate_expression(spark, text.collapse_repeated_words("x"), texts) == [
        "the theme",
        "a ab b a",
        "go",
    ]


def test_glob_treats_only_asterisk_as_wildcard(spark):
    names = ["a/b.min.js", "bxminxjs", "b.min.js\n"]
    assert evaluate_expression(
        spark, patterns.matches_glob("x", ["*.min.js"]), names
    ) == [True, False, False]


def test_glob_captures_are_non_greedy(spark):
    captures = F.array(*patterns.extract_glob_captures("x", "(*=*)", ["name", "value"]))
    assert evaluate_expression(spark, captures, ["so (a=b=c) and (d=e)"]) == [
        ["a", "b=c"]
    ]


def test_quoted_and_bracketed_log_fields_are_not_split(spark):
    assert evaluate_expression(
        spark, patterns.split_log_fields("x"), ['[a b]  c "d e"']
    ) == [["[a b]", "c", '"d e"']]


def test_email_inside_url_is_matched_as_part_of_url(spark):
    # The contact details are synthetic test data.
    message = "see https://x.example/?to=a@b.org or c@d.org, 555-555-0100 at 2025-03-14T12:00:00"
    assert evaluate_expression(spark, patterns.redact("x"), [message]) == [
        "see [URL] or [EMAIL], [PHONE] at [DATETIME]"
    ]
    assert evaluate_expression(spark, patterns.entities("x"), [message, "nothing"]) == [
        [
            "URL:https://x.example/?to=a@b.org",
            "EMAIL:c@d.org",
            "DATETIME:2025-03-14T12:00:00",
            "PHONE:555-555-0100",
        ],
        [],
    ]


def test_replace_json_fields_preserves_all_other_bytes(spark):
    document = ' { "z": 1.50, "age" :3,"inner":{"age":9}, "note":"\\"age\\":1 }" } '
    edited = replace_json_fields("x", F.create_map(F.lit("age"), F.lit("4")))
    assert evaluate_expression(spark, edited, [document, "{}", None]) == [
        document.replace(":3", ":4"),
        "{}",
        None,
    ]
