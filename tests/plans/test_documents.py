import json
from collections import Counter

import pytest

from signalyard import clock
from signalyard.functions import masks
from signalyard.operators.security import AccessPolicy, apply_access_policy
from signalyard.plans import documents
from signalyard.plans.documents import sql
from signalyard.sources.lake import SnapshotTable
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    physical_plan,
    rows,
)

# Synthetic documents with fields that are missing, null, duplicated or of the wrong type.
EDGE_CASE_DOCUMENTS = {
    "p1": {
        "type": "product",
        "name": "LANTERN",
        "unitPrice": 2.5,
        "categories": ["Tents", 7],
        "sizes": [[1], [], [1]],
    },
    "p2": {
        "type": "product",
        "unitPrice": None,
        "categories": "Tents",
        "sizes": [[1], 2],
    },
    "p3": {"type": "product", "unitPrice": "9", "categories": None, "sizes": [[1.5]]},
    "p4": {"type": "product", "categories": [], "sizes": []},
    "p5": '{"type":"product","a.b":1,"a.b":"last","unitPrice":-0.4}',
    "u1": {
        "type": "user",
        "age": 59,
        "roles": ["developer"],
        "skills": [],
        "order_ids": ["o2", "o1", "o1", "p1", 3],
    },
    "u2": {
        "type": "user",
        "age": "70",
        "roles": "developer",
        "skills": ["Go", 1],
        "order_ids": "o1",
        "address": "x",
    },
    "u3": {"type": "user", "age": 60},
    "o1": {
        "type": "order",
        "status": "new",
        "lines": [{"qty": 2}, {"qty": "3"}, None, {"qty": 4}],
    },
    "o2": {"type": "order", "lines": {"qty": 2}},
    "b1": "{}",
    "b2": '{"type":"prod',
    "b3": {"type": 5},
}


@pytest.mark.parametrize(
    "name",
    [
        "document_field_census",
        "category_price_tiers",
        "product_document_view",
        "user_orders_nested",
        "document_bulk_edit",
    ],
)
def test_edge_case_documents_match_reference_sql(spark, data, name):
    result_df = getattr(documents, name)(spark, data.add_documents(EDGE_CASE_DOCUMENTS))
    assert_matches_sql(result_df, getattr(sql, name.upper()), data.path)


def test_bulk_edit_modifies_only_targeted_values(spark, data, out):
    developer_doc = '{"z": 1.50, "type": "user", "age": 30, "roles": ["developer"], "skills": ["Go"]}'
    unchanged_docs = {
        "idle": '{"type":"user" }',
        "blob": "raw bytes",
        "order": '{"type":"order","age":99}',
    }
    documents.document_bulk_edit(
        spark, data.add_documents({"dev": developer_doc, **unchanged_docs}), out
    )
    expected_doc = developer_doc.replace("30", "31").replace(
        '["Go"]', '["Go","Python"]'
    )
    assert_rows_equal(
        SnapshotTable(spark, f"{out}/bucket").read().drop("changed", "run_id"),
        [
            ("dev", expected_doc, clock.now()),
            *((key, text, NOON) for key, text in unchanged_docs.items()),
        ],
    )


def test_bulk_edits_are_cumulative_and_retries_are_idempotent(spark, data, out):
    data.add_documents(
        {"dev": {"type": "user", "age": 30, "roles": ["developer"], "skills": []}}
    )
    for skill in ("Python", "Go", "Python"):
        edited_df = documents.document_bulk_edit(spark, data.path, out, skill=skill)
    assert rows(edited_df, "age", "skills") == [(32, ["Python", "Go"])]
    assert rows(
        documents.document_bulk_edit(spark, data.path, out, run_id="next year"), "age"
    ) == [(33,)]


def test_lookup_by_single_key_key_list_of_any_length_or_change_feed(spark, data):
    data.add_documents({"a": "not json", "A": "{}", "b": "{}", "%": "{}"})
    data.add(
        "topic_records",
        [
            ("doc-writes", 0, n, key, None, NOON)
            for n, key in enumerate(["b", "b", None, "a "])
        ],
    )

    def lookup(keys):
        return documents.document_key_lookup(spark, data.path, keys=keys)

    assert rows(lookup("a")) == [
        ("a", "not json", NOON)
    ] and "EqualTo(doc_key,a)" in physical_plan(lookup("a"))
    assert rows(lookup([])) == []
    assert_rows_equal(
        lookup(["%", "%", "A", *map(str, range(5000))]).select("doc_key"),
        [("%",), ("A",)],
    )
    assert rows(lookup(None), "doc_key") == [("b",)]


def test_upsert_is_idempotent(spark, data, out, tmp_path):
    export_path = tmp_path / "export.json"
    existing_docs = [
        {"doc_key": key, "doc": "old", "updated_at": NOON.isoformat()}
        for key in ("kept", "same", "edit", "gone")
    ]
    export_path.write_text("\n".join(map(json.dumps, existing_docs)))
    writes = [
        ("same", "old"),
        ("edit", None),
        ("edit", "new"),
        ("gone", None),
        ("born", "new"),
        (None, "lost"),
    ]
    data.add(
        "topic_records",
        [
            ("doc-writes", 0, n, key, text, at(n))
            for n, (key, text) in enumerate(writes)
        ],
    )

    assert_rows_equal(
        documents.document_upsert_job(
            spark, data.path, out, export_dir=str(export_path)
        ),
        [
            ("kept", "old", "unchanged", NOON),
            ("same", "old", "unchanged", NOON),
            ("edit", "new", "replaced", at(2)),
            ("born", "new", "inserted", at(4)),
        ],
    )
    bucket = SnapshotTable(spark, f"{out}/bucket")
    assert dict(rows(bucket.read(), "doc_key", "revision")) == {
        "kept": 0,
        "same": 0,
        "edit": 1,
        "born": 1,
    }
    rows_before_rerun = rows(bucket.read())
    documents.document_upsert_job(spark, data.path, out, export_dir=str(export_path))
    assert_rows_equal(bucket.read(), rows_before_rerun)


def test_sample_is_deterministic_and_varies_by_seed(spark, data):
    data.add_documents(
        {f"big{n}": {"type": "big"} for n in range(40)}
        | {"one": {"type": "small"}, "none": "{}"}
    )
    sample, same_seed, other_seed = (
        rows(documents.random_document_sample(spark, data.path, seed=seed))
        for seed in (1, 1, 2)
    )
    assert Counter(
        (doc_type, population) for doc_type, _, population, _, _ in sample
    ) == {("big", 40): 5, ("small", 1): 1}
    assert sorted(sample) == sorted(same_seed) != sorted(other_seed)


def test_masked_skill_counts_stay_within_range(spark, sample_dir):
    masked_df = documents.secured_user_view(spark, sample_dir, viewers=["alder"])
    assert {count for count, in rows(masked_df, "skill_count")} == {None, *range(1, 13)}


def test_masked_skill_count_is_null_only_when_skills_is_not_an_array(spark, data):
    skills = {"none": None, "text": "Go", "empty": []}
    data.add_documents(
        {
            key: {"type": "user", "tenant": "alder", "skills": value}
            for key, value in skills.items()
        }
    )
    non_null_df = documents.secured_user_view(spark, data.path).filter(
        "skill_count IS NOT NULL"
    )
    result_df = non_null_df.selectExpr("viewer", "doc_key", "skill_count > 0")
    assert_rows_equal(result_df, [("admin", "empty", False), ("alder", "empty", True)])


def test_denial_overrides_grant_and_ungranted_column_is_null(spark):
    df = make_df(
        spark, "tenant string, pay int", [("a", 1), ("b", 2), ("c", 3), (None, 4)]
    )
    policy = AccessPolicy("tenant", grants={"pay": ["a", "b"]}, denials={"pay": ["b"]})
    assert_rows_equal(
        apply_access_policy(df, policy, ["a", "b", "c", "stranger"]),
        [("a", "a", 1), ("b", "b", None), ("c", "c", None)],
    )


def test_mask_on_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="emial"):
        apply_access_policy(
            make_df(spark, "tenant string, email string", []),
            AccessPolicy("tenant", masks={"emial": masks.email()}),
            ["a"],
        )
