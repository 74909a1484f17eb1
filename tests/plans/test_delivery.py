import random
from collections import defaultdict
from xml.etree import ElementTree

from pyspark.sql import functions as F

from signalyard.plans import delivery
from signalyard.plans.delivery import sql
from signalyard.plans.delivery.build_logs import merge_multiline_entries
from signalyard.sources.catalog import read_table
from tests.support import (
    NOON,
    DataFolder,
    assert_matches_sql,
    assert_rows_equal,
    at,
    rows,
    stored,
)


def test_multiline_entries_merge_across_chunks_but_not_across_files(spark, data):
    data.add_lines(
        "build_log", ["left over", "[1] start", *["  more"] * 7, "", "[2] start"], "a"
    )
    data.add_lines("build_log", ["  alone"], "b")
    entries_df = merge_multiline_entries(
        read_table(spark, data.path, "file_lines"),
        F.col("line_text").startswith("["),
        3,
    )
    assert_rows_equal(
        entries_df.select("file_path", "first_line", "message"),
        [
            ("a", 1, "left over"),
            ("a", 2, "[1] start" + "\n  more" * 7 + "\n"),
            ("a", 11, "[2] start"),
            ("b", 1, "  alone"),
        ],
    )


def test_log_shipping_is_idempotent(spark, data, out):
    data.add_lines("server_log", ["2025-03-14 12:00:00 up"])
    delivery.ci_log_shipping(spark, data.path, out)
    delivery.ci_log_shipping(spark, data.path, out)
    assert stored(
        spark, f"{out}/entries/index_name=jenkins-logs-2025.03.14", "service"
    ) == [("jenkins",)]


def test_shipped_entries_are_retained_after_log_rotation(spark, tmp_path, out):
    for file_name in ("a.log", "b.log"):
        input_dir = DataFolder(tmp_path / file_name).add_lines(
            "build_log", ["[x]"], file_name
        )
        shipped_df = delivery.ci_log_shipping(spark, input_dir, out)
    assert_rows_equal(shipped_df.select("file_path"), [("a.log",), ("b.log",)])


def test_load_test_trend_retains_runs_after_source_files_are_removed(
    spark, data, sample_dir, out
):
    initial_count = delivery.load_test_gate(spark, sample_dir, out).count()
    data.add_lines(
        "load_test",
        ["timeStamp,elapsed", "1,100", "2,300,x", "3,-5", "timeStamp,elapsed", ""],
        "new",
    )
    trend_df = delivery.load_test_gate(spark, data.path, out, limit_ms=199)
    assert trend_df.count() == initial_count + 1
    assert rows(trend_df.filter("file_path = 'new'")) == [("new", 2, 1, 200.0, "FAIL")]


def test_health_metrics_are_null_for_failed_requests_and_zero_for_empty_lists(
    spark, data, out
):
    node = {
        "num_executors": 2,
        "offline": True,
        "executors": [None, {"current_executable": "job"}, {}],
    }
    future_queue_items = [{"in_queue_since": int(NOON.timestamp()) * 1000 + 1999}, None]
    polls = [
        (1, "c", NOON, None, None, None),
        (2, "c", NOON, [], [], []),
        (3, "c", NOON, future_queue_items, [node, {}, None], [{}]),
    ]
    delivery.ci_health_metrics(spark, data.add("ci_polls", polls), out)
    health_df = delivery.ci_health_metrics(spark, data.path, out)
    assert [row[3:] for row in rows(health_df)] == [
        (None,) * 6,
        (0,) * 6,
        (2, -1, 2, 1, 1, 0),
    ]
    assert_matches_sql(health_df, sql.CI_HEALTH_METRICS, data.path)
    log_lines = sorted(line for line, in rows(spark.read.text(f"{out}/metrics_log")))
    assert len(log_lines) == 3
    assert log_lines[0].startswith(
        "poll_id=1 controller=c polled_at=2025-03-14T12:00:00Z queue_length=unknown"
    )


def test_plugin_audit_warns_on_malformed_lines_and_missing_latest_version(
    spark, data, out
):
    data.add_lines(
        "plugins_wanted", ["git:1", "jq:2.1", "ant:3:x", ":bad", "bare"], "wanted"
    )
    data.add_lines(
        "plugins_installed", ["git", " git  1", "git 9", "jq 2.1.0"], "installed"
    )
    data.add_lines("plugins_latest", ["git 2", "jq 3"], "latest")
    assert_rows_equal(
        delivery.plugin_audit(spark, data.path, out).select(
            "plugin", "wanted", "status"
        ),
        [
            ("git", "1", "OK"),
            ("jq", "2.1", "VERSION MISMATCH"),
            ("ant", "3:x", "MISSING"),
        ],
    )
    assert_rows_equal(
        stored(spark, f"{out}/warnings", "warning", "subject"),
        [
            ("skipped_line", ":bad"),
            ("skipped_line", "bare"),
            ("no_latest_version", "ant"),
        ],
    )


def test_secret_scan_fails_repos_only_on_findings_in_scanned_files(spark, data, out):
    # These are dummy credentials for testing.
    body = "ok\r\nurl = 'MySQL://user:made-up@host'\r\nSECRET_KEY"
    files = [
        ("leaky", "a.py", body),
        ("clean", "a.min.js", body),
        ("clean", "a.PY", body),
        ("clean", "b.py", None),
    ]
    findings_df = delivery.secret_scan(
        spark, data.add("repo_files", [(n, *file) for n, file in enumerate(files)]), out
    )
    assert_rows_equal(
        findings_df.select("line_no", "rule_name"),
        [(2, "p4"), (3, "secret"), (3, "secret_key")],
    )
    assert_rows_equal(
        stored(spark, f"{out}/verdicts"),
        [("leaky", 1, 3, "FAIL"), ("clean", 0, 0, "PASS")],
    )


def dependencies_by_element_tree(files):
    def get_child_text(parent, tag):
        return (parent.findtext(f"{{*}}{tag}") or "").strip() or None

    for file_id, repo, _, body in files:
        try:
            project = ElementTree.fromstring(body or "")
        except ElementTree.ParseError:
            continue
        for position, dep in enumerate(
            project.findall("{*}dependencies/{*}dependency"), 1
        ):
            artifact_ids = get_child_text(project, "artifactId"), get_child_text(
                dep, "artifactId"
            )
            yield file_id, position, repo, *artifact_ids, get_child_text(
                dep, "version"
            ), get_child_text(dep, "scope") or "compile"


def test_grep_counts_matches_keeps_last_ten_and_reports_duplicates(spark, data):
    data.add_lines(
        "build_log",
        ["ok", "[DEBUG] error", "ERROR", *[f"an Exception {n % 9}" for n in range(11)]],
        "busy",
    )
    data.add_lines("server_log", ["fine"], "calm")
    last_ten = [f"an Exception {n % 9}" for n in range(1, 11)]
    assert_rows_equal(
        delivery.log_file_grep(spark, data.path),
        [("busy", 14, 12, 3, last_ten, 2), ("calm", 1, 0, None, [], 0)],
    )


def test_build_is_flagged_only_above_twice_its_estimate_or_two_hours(spark, data, out):
    builds = [(True, 200, 100), (True, 201, 100), (False, 999, 1), (True, 0, -1)]
    builds += [(True, 7_200_001, None), (True, None, 1)]
    data.add(
        "ci_polls",
        [
            (1, "c", NOON, None, None, [("job", *build, None) for build in builds]),
            (2, "c", NOON),
        ],
    )
    for _ in range(2):
        delivery.slow_build_watch(spark, data.path, out)
    findings = stored(spark, f"{out}/build_performance", "job_pos", "finding")
    assert_rows_equal(
        findings, [(2, "SLOW_BUILD"), (4, "SLOW_BUILD"), (5, "LONG_RUNNING")]
    )


def test_saturation_alert_fires_above_threshold_and_ignores_failed_polls(spark, data):
    def make_poll(second, num_busy):
        return (
            second,
            "c",
            at(second),
            (
                None
                if num_busy is None
                else [("node", 20, False, [("build",)] * num_busy + [(None,)])]
            ),
        )

    data.add("ci_polls", [])
    data.add(
        "executor_polls",
        [make_poll(0, 17), make_poll(30, 18), make_poll(60, None), make_poll(120, 1)],
    )
    states_df = delivery.executor_saturation_alert(spark, data.path, for_s=60)
    assert_rows_equal(
        states_df,
        [
            ("c", at(s), 90.0, at(30), "firing" if s == 90 else "pending")
            for s in (30, 60, 90)
        ],
    )


def make_pom_xml(artifact, dependencies):
    elements = "".join(
        f"<dependency><artifactId>{name}</artifactId>"
        f"<version>{version or ''}</version><scope>{scope}</scope></dependency>"
        for name, version, scope in dependencies
    )
    return f"<project><artifactId>{artifact}</artifactId><dependencies>{elements}</dependencies></project>"


def conflicts_by_bfs(poms):
    """Yield version conflicts found by breadth-first search of the dependency graph.

    Dependencies are visited in declaration order, so the first path to reach a library determines its version.
    """
    for artifact in {artifact for artifact, _ in poms}:
        queue = [(artifact, 1)]
        requests_by_library = defaultdict(list)
        for parent, depth in queue:
            for name, version, scope in (
                dep for owner, deps in poms if owner == parent for dep in deps
            ):
                if scope != "test" and version and name != artifact:
                    requests_by_library[name].append((version, parent, depth))
                if scope != "test" and name not in dict(queue):
                    queue.append((name, depth + 1))
        for name, requests in requests_by_library.items():
            if len(versions := sorted({version for version, *_ in requests})) > 1:
                yield artifact, name, versions, *requests[0]
