import pytest

from signalyard.functions.required_text import required_texts


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("timeout", [["timeout"]]),
        ("errors?", [["error", "errors"]]),
        ("errors*found", [["error"], ["found"]]),
        ("errors{0,2}", [["error"]]),
        ("no+pe", [["n"], ["o"], ["pe"]]),
    ],
)
def test_quantifier_applies_only_to_last_character_of_literal(pattern, expected):
    assert required_texts(pattern) == expected
