import random

from signalyard.llm import jobs
from signalyard.llm.url_rules import UrlRule, apply_url_rules, create_rules_df
from signalyard.session import overridden
from tests.support import assert_rows_equal, make_df, rows


def test_verdicts_match_brute_force_when_rules_span_slices(spark, as_if_large):
    rng = random.Random(2)

    def random_host():
        return ".".join(rng.choices(["a", "b", "a-b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/a", "/b", "/ab", "/", "/𝄞"], k=rng.randint(0, 4)))

    rules = [
        UrlRule(rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(200)
    ]
    sites = [(random_host(), random_path()) for _ in range(600)] + [
        ("a.b", random_path()) for _ in range(300)
    ]

    def get_expected_row(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return (
            (host, path, best.host + best.path, best.verdict)
            if best
            else (host, path, None, "block")
        )

    pages_df = make_df(
        spark, "url string", [(f"http://{host}{path}?q",) for host, path in sites]
    )
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = apply_url_rules(
            pages_df, create_rules_df(spark, rules), default="block"
        )
    assert_rows_equal(
        result_df.drop("url"), [get_expected_row(*site) for site in sites]
    )


def test_handles_url_edge_cases_and_column_name_collisions(spark):
    long_host = "a." * 5000 + "net"
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        (
            "http://É.EXAMPLE.net/en/A#b?c",
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x://net/a\nb://org/fr/", "net", "/a\nb://org/fr/", "net/", "block"),
        (f"://{long_host}/", long_host, "/", "net/", "block"),
    ]
    pages_df = make_df(
        spark,
        "url string, host int, row int, `a.key` int",
        [(url, 1, 2, 3) for url, *_ in expected],
    )
    result_df = apply_url_rules(pages_df, create_rules_df(spark, jobs.CRAWL_RULES))
    assert result_df.columns == [
        "url",
        "host",
        "row",
        "a.key",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows_equal(
        result_df, [(url, host, 2, 3, *rest) for url, host, *rest in expected]
    )


def test_handles_conflicting_and_incomplete_rules(spark):
    rules = [
        ("allow", "A.b", None),
        ("block", "a.b", ""),
        ("allow", None, "/"),
        (None, "c", ""),
        ("block", "", "/ad"),
    ]
    pages_df = make_df(spark, "url string", [("x://a.b",), ("x://c/",), ("x://c/ads",)])
    result_df = apply_url_rules(
        pages_df, make_df(spark, "verdict string, host string, path string", rules)
    )
    assert_rows_equal(
        result_df.select("rule", "verdict"),
        [("a.b", "block"), (None, "allow"), ("/ad", "block")],
    )


def test_handles_empty_rules_or_pages(spark):
    page_df = make_df(spark, "url string", [("x://a.net/",)])
    assert rows(apply_url_rules(page_df, create_rules_df(spark, [])), "verdict") == [
        ("allow",)
    ]
    assert (
        rows(
            apply_url_rules(page_df.limit(0), create_rules_df(spark, jobs.CRAWL_RULES))
        )
        == []
    )
