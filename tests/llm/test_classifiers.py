"""Tests for the quality classifier and language identification."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from lakeferry.llm import language, quality
from tests.llm.corpora import SYLLABLES, collect_by_id, generate_text, table
from tests.support import physical_plan

LABEL_SCHEMA = "doc_id long, quality int"
LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"


def generate_corrupted_text(rng, corruption_type):
    """Generate synthetic text with added symbols, uppercased words or repeated words."""
    words = generate_text(rng, 40).split()
    corrupt = (
        lambda word: word + "###",
        lambda word: word.upper() + "!!",
        lambda word: " ".join([word] * 9),
    )[corruption_type]
    return " ".join(map(corrupt, words))


def test_sharded_quality_training_generalizes_to_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 100)
    rng = random.Random(1)
    rows = [
        (
            n,
            (
                generate_corrupted_text(rng, n % 3)
                if n % 4 == 0
                else generate_text(rng, rng.randint(10, 200))
            ),
        )
        for n in range(400)
    ]
    edge_case_rows = [
        (400, None),
        (401, ""),
        (402, generate_text(rng, 200_000)),
        (None, rows[1][1]),
        rows[2],
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (300, None),
        (301, 7),
        (None, 0),
        (999, 0),
    ]
    docs = table(spark, rows + edge_case_rows)

    model = quality.train_quality(
        docs,
        table(spark, labels, LABEL_SCHEMA),
        features=quality.NgramFeaturizer(bits=14),
    )
    scored_df = quality.score_quality(docs, model)
    scores = {doc_id: row.score for doc_id, row in collect_by_id(scored_df).items()}
    assert all((scores[n] >= 0.7) == (n % 4 > 0) for n in range(300, 400))
    assert (
        0 < scores[400] == scores[401] < 1
        and 0 <= scores[402] <= 1
        and scores[None] == scores[1]
    )
    assert scored_df.count() == 405


def test_quality_score_is_one_half_without_training_examples(spark):
    docs = spark.range(2).selectExpr("id AS doc_id", "'some text' AS text")
    model = quality.train_quality(
        docs,
        table(spark, [], LABEL_SCHEMA),
        passes=1,
        features=quality.NgramFeaturizer(bits=8),
    )
    scored_df = quality.score_quality(docs, model)
    assert [row.score for row in scored_df.collect()] == [
        0.5,
        0.5,
    ] and "Exchange" not in physical_plan(scored_df)
    assert quality.score_quality(table(spark, []), model).isEmpty()


def test_ftrl_update_matches_published_formula():
    optimizer = quality.FtrlOptimizer(alpha=0.5, beta=1, l1=0.2, l2=0.1)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1.0, 0.2]), 1)
    assert state.tolist() == [[-0.5, 0, -0.1], [0.25, 0, pytest.approx(0.01)]]
    assert optimizer.weights(*state).tolist() == [pytest.approx(0.3 / 3.1), 0, 0]


def test_feature_vector_is_independent_of_other_texts_in_batch():
    texts = ["a a a b", None, "b a, a", ""]
    row_ids, indices, values = quality.NgramFeaturizer().of(pa.array(texts))
    for row_id, text in enumerate(texts):
        _, expected_indices, expected_values = quality.NgramFeaturizer().of(
            pa.array([text], pa.string())
        )
        assert indices[row_ids == row_id].tolist() == expected_indices.tolist()
        assert values[row_ids == row_id].tolist() == expected_values.tolist()


def test_training_and_scoring_match_reference_ftrl(spark):
    rng = random.Random(5)
    featurizer = quality.NgramFeaturizer(bits=6)
    optimizer = quality.FtrlOptimizer()
    rows = [
        (
            n,
            generate_corrupted_text(rng, n % 3) if n % 2 else generate_text(rng, 30),
            1 - n % 2,
        )
        for n in range(20)
    ]
    docs = table(spark, rows, "doc_id long, text string, quality int")
    model = quality.train_quality(docs, docs, passes=2, features=featurizer)

    def featurize(text: str) -> dict:
        return dict(zip(*featurizer.of(pa.array([text]))[1:]))

    def compute_weight(n: int) -> float:
        thresholded = math.copysign(
            max(abs(grad_sums[n]) - optimizer.l1, 0), grad_sums[n]
        )
        return -thresholded / (
            (optimizer.beta + sq_grad_sums[n] ** 0.5) / optimizer.alpha + optimizer.l2
        )

    def score(text: str) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(compute_weight(n) * value for n, value in featurize(text).items())
            )
        )

    grad_sums, sq_grad_sums = Counter(), Counter()
    for text, label in (
        2 * docs.orderBy(xxhash64("doc_id", lit(1))).select("text", "quality").collect()
    ):
        error = score(text) - label
        for n, value in featurize(text).items():
            new_sq_sum = sq_grad_sums[n] + (error * value) ** 2
            grad_sums[n] += error * value - (
                new_sq_sum**0.5 - sq_grad_sums[n] ** 0.5
            ) / optimizer.alpha * compute_weight(n)
            sq_grad_sums[n] = new_sq_sum
    expected = {doc_id: score(text) for doc_id, text, _ in rows}
    assert dict(quality.score_quality(docs, model).collect()) == pytest.approx(
        expected, abs=1e-5
    )


def count_greedy_phrases(reference: str, text: str) -> int:
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None)
@given(st.text("abc", max_size=60), st.text("abcd", max_size=50), st.integers(1, 60))
def test_automaton_phrase_count_matches_greedy_parse_for_any_lane_length(
    reference, text, lane_length
):
    lanes = (
        np.frombuffer(
            text.encode() + bytes(lane_length - len(text) % lane_length), np.uint8
        )
        .reshape(-1, lane_length)
        .T
    )
    automaton = language.build_automaton("xx", reference.encode())
    assert automaton.count_phrases(
        lanes, np.arange(lanes.shape[1]) > 0
    ).sum() == count_greedy_phrases(reference, text)


def test_predictions_match_greedy_parse_of_full_text(spark):
    rng = random.Random(7)
    references = {
        "aa": f"{generate_text(rng, 6000)} ",
        "zz": f"{generate_text(rng, 500).replace('ka', 'ak')} {'ab' * 99}a ",
    }
    labelled_df = table(
        spark,
        [(0, text, lang) for lang, text in references.items()] * 2,
        LABELLED_DOC_SCHEMA,
    )
    texts = [
        generate_text(rng, 1200),
        references["aa"][-4001:].strip(),
        "ab" * 3000,
        references["zz"] * 3,
    ]
    model = language.train_language_models(labelled_df, reference_bytes=99_999)
    predictions = language.identify_languages(
        table(spark, 2 * list(enumerate(texts))), model
    ).collect()
    for doc_id, text in enumerate(texts):
        costs = (
            count_greedy_phrases(reference, text) * math.log2(len(reference) + 256)
            for reference in references.values()
        )
        bits, lang = min(zip(costs, references))
        actual = [
            (row.lang_pred, row.bits_per_byte)
            for row in predictions
            if row.doc_id == doc_id
        ]
        assert actual == [(lang, pytest.approx(bits / len(text)))] * 2


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    rng = random.Random(2)
    lang_codes = sorted(SYLLABLES)
    rows = [
        (
            n,
            generate_text(rng, rng.randint(3, 80), lang_codes[n % 3]),
            lang_codes[n % 3],
        )
        for n in range(240)
    ]
    model = language.train_language_models(
        table(
            spark,
            [*rows[:180], (500, "text", None), (501, None, "dd")],
            LABELLED_DOC_SCHEMA,
        )
    )
    assert [automaton.language for automaton in model] == lang_codes

    mostly_bb_text = (
        generate_text(rng, 2000, "aa") + " " + generate_text(rng, 150_000, "bb")
    )
    edge_case_rows = [
        (600, None),
        (601, ""),
        (602, "12 + 3 €"),
        (603, "漢字"),
        (604, mostly_bb_text),
        (605, rows[200][1].upper()),
    ]
    docs = table(
        spark, [row[:2] for row in rows[180:]] + edge_case_rows + [(None, rows[0][1])]
    )
    predictions = collect_by_id(language.identify_languages(docs, model))
    assert all(
        predictions[n].lang_pred == lang and predictions[n].score > 0.5
        for n, _, lang in rows[180:]
    )
    assert [tuple(predictions[n])[1:] for n in (600, 601, 602)] == [
        ("und", 0, None)
    ] * 3
    assert predictions[603].score < 0.5
    assert [predictions[n].lang_pred for n in (604, 605, None)] == [
        "bb",
        rows[200][2],
        "aa",
    ]

    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and set(collect_by_id(filtered_df)) == {
        *range(180, 240),
        604,
        605,
        None,
    }


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = table(
        spark, [(1, "same text", "zz"), (2, "same text", "aa")], LABELLED_DOC_SCHEMA
    )
    tied_df = language.identify_languages(docs, language.train_language_models(docs))
    assert {(row.lang_pred, row.score) for row in tied_df.collect()} == {("aa", 0.5)}
    model = language.train_language_models(docs.filter("false"))
    assert model == [] and {
        row.lang_pred for row in language.identify_languages(docs, model).collect()
    } == {"und"}
    assert language.identify_languages(docs.filter("false"), model).isEmpty()


def test_filtering_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = table(
        spark,
        [(1, "some text", None), (2, "да", None), (3, "12 + 3", None), (4, None, None)],
        LABELLED_DOC_SCHEMA,
    )
    assert set(
        collect_by_id(
            language.filter_by_language_score(
                docs, language.train_language_models(docs)
            )
        )
    ) == {1, 2}


def test_model_stays_within_size_limit_for_hundreds_of_languages(spark):
    def make_text(lang_id, seed):
        """Generate synthetic text from a ten-word vocabulary specific to the language."""
        rng = random.Random(lang_id)
        vocabulary = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(10)
        ]
        return " ".join(random.Random(seed).choices(vocabulary, k=40))

    rows = [(n, make_text(n % 300, n), f"l{n % 300:03d}") for n in range(3300)]
    docs = table(spark, rows, LABELLED_DOC_SCHEMA)
    model = language.train_language_models(
        docs.filter("doc_id >= 300"), total_texts=1500, model_bytes=8 << 20
    )
    assert (
        len(model) == 300
        and sum(automaton.moves.nbytes for automaton in model) <= 8 << 20
    )
    predictions = collect_by_id(
        language.identify_languages(docs.filter("doc_id < 300"), model)
    )
    assert {doc_id: row.lang_pred for doc_id, row in predictions.items()} == {
        n: lang for n, _, lang in rows[:300]
    }
