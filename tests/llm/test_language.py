import random
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm.gru import PAD, ByteGru
from signalyard.llm.language import (
    CONTEXT_BYTES,
    SEGMENT_BYTES,
    filter_identified,
    predict_mean_probabilities,
    train_language_id_model,
    with_language,
    with_rejection_reason,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, generate_text, make_texts_df
from tests.support import assert_rows_equal, make_df, physical_plan, rows, stored


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(3, 2, rng, np.float64)
    segments = rng.integers(4, size=(6, 3))
    classes = np.array([0, 1, 1])
    segments[4:, 0] = PAD

    def loss(weights):
        return -np.log(
            weights.probabilities(segments)[:, classes, range(3)][segments != PAD]
        ).mean()

    for name, gradient in network.gradients(segments, classes)._asdict().items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + step}))
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5, abs=1e-15
        )


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = ByteGru.untrained(4, 2, np.random.default_rng(1), np.float64)
    baseline = network.probabilities(np.array([[1], [2], [3]]))[1, 0, 0]
    variants = np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9], [PAD] * 3])
    padded, left_changed, right_changed = network.probabilities(variants)[1, 0]
    assert padded == pytest.approx(baseline, abs=1e-12) and pytest.approx(
        baseline
    ) not in (left_changed, right_changed)


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (seed, generate_text(30, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*records, records[0], (None, None, "xx"), (1, "123", "yy"), (2, "text", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_id_model(labelled, steps=60)


def test_predicts_language_of_held_out_texts(model):
    assert model.languages == ("de", "el", "en")
    for lang in SYLLABLES:
        predictions = model.predict(
            pa.array([generate_text(4, seed, lang) for seed in range(100, 200)])
        )
        assert predictions.field("language").to_pylist() == [lang] * 100


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_id_model(labelled.repartition(3), steps=60)
    assert all(map(np.array_equal, retrained.network, model.network))


def test_prediction_uses_entire_long_text(model):
    (prediction,) = model.predict(
        pa.array([generate_text(10_000, 1) + generate_text(20_000, 1, "de")])
    ).to_pylist()
    assert prediction["language"] == "de" and 0.6 < prediction["score"] < 0.8


def test_with_language_handles_edge_cases_without_shuffle(spark, model):
    texts = [None, "", "12 + 3 ½ 🙂", "και", "και"]
    docs = make_df(
        spark,
        "text string, score string, guess int",
        [(text, "old", 1) for text in texts],
    )
    result_df = with_language(docs, model)
    assert result_df.columns == [
        "text",
        "score",
        "guess",
        "lang_pred",
    ] and "Exchange" not in physical_plan(result_df)
    assert (
        rows(result_df, "lang_pred", "score")
        == [("und", 0.0)] * 3 + [("el", pytest.approx(1, abs=0.1))] * 2
    )


def test_rejects_mixed_and_undetermined_texts(spark, model):
    mixed_text = " ".join(
        generate_text(count, 1, lang)
        for lang, count in (("en", 70), ("de", 55), ("el", 35))
    )
    assert rows(
        filter_identified(
            make_texts_df(spark, [mixed_text, "42", generate_text(50, 1)]), model
        ),
        "doc_id",
    ) == [(2,)]


@pytest.mark.parametrize("plan", ["spark", "as_if_large"])
def test_writes_rejected_rows_with_reason(spark, model, out, request, plan):
    request.getfixturevalue(plan)
    mixed_text = " ".join(generate_text(60, 1, lang) for lang in SYLLABLES)
    clean_text = generate_text(50, 1)
    records = [
        (0, mixed_text, 7),
        (0, clean_text, 7),
        (None, None, 7),
        (None, clean_text, 7),
        (None, clean_text, 7),
    ]
    docs = make_df(spark, "doc_id long, text string, score int", records)
    assert_rows_equal(
        filter_identified(docs, model, 0.6, out), [records[1], *records[3:]]
    )
    assert_rows_equal(
        stored(spark, out, "doc_id", "rejection"),
        [(0, "mixed"), (None, "undetermined")],
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    model = train_language_id_model(empty_df)
    assert rows(with_language(make_texts_df(spark, ["word"]), model)) == [
        (0, "word", "und", 0.0)
    ]
    assert rows(with_language(empty_df, model)) == []


def reference_probabilities(network, text):
    """Return per-position probabilities from a single unsegmented pass in each direction."""
    logits = np.tile(network.bias.T.astype(float), (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.inputs.shape[2])
        for pos in positions:
            input_proj = network.inputs[:, text[pos] + 257 * direction]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += network.readout[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_probabilities_match_reference_gru_on_segments_with_context(model):
    texts = [
        f"{generate_text(size, 1)} {generate_text(size // 2, 2, 'de')} {generate_text(size // 3, 3, 'el')}"
        for size in (1, 12, 90, 400)
    ]
    for text, actual in zip(
        map(str.encode, texts),
        predict_mean_probabilities(model.network, pa.array(texts)),
    ):
        byte_probs = []
        for start in range(0, len(text), SEGMENT_BYTES):
            left_context = min(start, CONTEXT_BYTES)
            window_probs = reference_probabilities(
                model.network,
                text[start - left_context : start + SEGMENT_BYTES + CONTEXT_BYTES],
            )
            byte_probs += list(
                window_probs[left_context : left_context + SEGMENT_BYTES]
            )
        assert len(byte_probs) == len(text) and actual == pytest.approx(
            np.mean(byte_probs, axis=0), abs=1e-5
        )


def test_segmented_inference_approximates_full_pass_on_monolingual_text(model):
    texts = [generate_text(300, 7, lang) for lang in SYLLABLES]
    for text, actual in zip(
        texts, predict_mean_probabilities(model.network, pa.array(texts))
    ):
        assert actual == pytest.approx(
            reference_probabilities(model.network, text.encode()).mean(axis=0),
            abs=0.001,
        )


def test_ties_resolve_to_first_language(model):
    uniform_network = model.network._replace(
        readout=0 * model.network.readout, bias=0 * model.network.bias
    )
    assert replace(model, network=uniform_network).predict(pa.array(["word"])).field(
        "language"
    ).to_pylist() == ["de"]


def test_training_covers_ends_of_long_texts(spark):
    records = [
        (seed, f"{'0 ' * 2000}{generate_text(300, seed, lang)}", lang)
        for lang in ("en", "de")
        for seed in range(2)
    ]
    model = train_language_id_model(make_df(spark, DOCUMENTS_SCHEMA, records), steps=60)
    assert model.predict(
        pa.array([generate_text(9, 9), generate_text(9, 9, "de")])
    ).field("language").to_pylist() == ["en", "de"]


@pytest.mark.parametrize("languages", [4, 12, 30])
def test_retains_clean_documents_regardless_of_language_count(spark, languages):
    # Each synthetic language has its own syllables, drawn from the same Latin alphabet.
    rng, records = random.Random(languages), []
    for language in range(languages):
        syllables = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 3)))
            for _ in range(40)
        ]
        for _ in range(3000 // languages):
            words = (
                "".join(rng.choices(syllables, k=rng.randint(1, 3)))
                for _ in range(rng.randint(5, 150))
            )
            records.append((len(records), " ".join(words), str(language)))
    docs = make_df(spark, DOCUMENTS_SCHEMA, records)
    held_out_df = with_rejection_reason(
        docs, train_language_id_model(docs.filter("doc_id % 4 > 0"))
    ).filter("doc_id % 4 = 0")
    ((retention_rate, accuracy),) = rows(
        held_out_df.selectExpr(
            "avg(int(rejection IS NULL))", "avg(int(lang_pred = lang))"
        )
    )
    assert retention_rate >= 0.99 and accuracy >= 0.98
