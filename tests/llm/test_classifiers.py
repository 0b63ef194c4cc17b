"""Tests for the language and toxicity classifiers, based on their accuracy on unseen texts."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from comptoir.llm import subsequences
from comptoir.llm.language import fit_language_model, identify_languages
from comptoir.llm.sampling import sample_labelled_texts
from comptoir.llm.subsequences import LandmarkIndex
from comptoir.llm.texts import PART_BYTES
from comptoir.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_on_sample,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    INSULTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
    insert_words,
)
from tests.support import get_executed_plan, create_dataframe, collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def sentence(rng, *words):
    return (
        insert_words(
            generate_prose(rng.choice(list(SYLLABLES)), 9, rng).replace(".", ""),
            words,
            rng,
        )
        + "."
    )


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    labels = rng.choices(list(SYLLABLES), [20, 2, 1], k=600)
    rows = [
        (doc_id, generate_prose(lang, 60, rng), lang)
        for doc_id, lang in enumerate(labels)
    ]
    return fit_language_model(create_dataframe(spark, LABELLED_SCHEMA, rows))


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(2)
    rows = [
        (n, sentence(rng, *rng.choices(INSULTS, k=n % 5 == 0)), int(n % 5 == 0))
        for n in range(1000)
    ]
    edge_case_rows = [
        (1000, None, 1),
        (1001, "", 0),
        (1002, "nitwit", None),
        (None, "ka", 1),
        *rows[:3],
    ]
    return fit_toxicity_model(
        create_dataframe(
            spark, "doc_id bigint, text string, toxic int", rows + edge_case_rows
        )
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labelled_df = spark.range(3000).selectExpr(
        "id", "repeat(string(id + 1000), 5) as text", "id % 30 = 0 as label"
    )
    sample, repartitioned_sample = (
        sample_labelled_texts(
            df.select("id", "text"),
            df.select("id", "label"),
            max_rows=100,
            max_bytes=1000,
        )
        for df in (
            labelled_df,
            labelled_df.union(labelled_df).repartition(3, "text").distinct(),
        )
    )
    assert sample == repartitioned_sample
    assert Counter(sample["label"].to_pylist()) == {"true": 25, "false": 25}


def test_sample_takes_one_text_from_a_skewed_key(spark):
    texts_df = spark.range(3000).selectExpr(
        "least(id, 4) as key", "if(id % 7 = 6, null, string(id)) as text"
    )
    sample = sample_labelled_texts(
        texts_df, spark.range(5).selectExpr("id", "'x'"), max_rows=100, max_bytes=10_000
    )
    assert len(sample) == 5 and {"0", "1", "2", "3"} < set(sample["text"].to_pylist())


def test_identifies_language_of_unseen_texts_without_a_shuffle(spark, languages):
    rng = random.Random(3)
    labels = list(SYLLABLES) * 60
    docs_df = documents(
        spark, [generate_prose(lang, rng.randint(4, 80), rng) for lang in labels]
    )
    result_df = identify_languages(docs_df, languages)
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_sorted_rows(
        result_df.filter("not rejected").select("doc_id", "lang_pred")
    ) == list(enumerate(labels))


def test_texts_without_letters_or_in_another_script_are_rejected(spark, languages):
    rng = random.Random(4)
    mixed_text = f"{generate_prose('ka', 100, rng)} {generate_prose('or', 80, rng)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "Это предложение написано совсем на другом языке",
        mixed_text,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    rows = identify_languages(docs_df, languages).orderBy("doc_id").collect()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert [row.rejected for row in rows[-2:]] == [True, False]


def test_long_texts_are_classified_without_truncation(languages, toxicity):
    rng = random.Random(5)
    prefix = generate_prose("ka", 500, rng) + " "
    suffix = generate_prose("or", 500, rng) + " "
    repeats = PART_BYTES // len(prefix) + 9
    logits, _, subword_counts = languages.averages(
        pa.array([prefix, suffix, prefix * repeats + suffix * 2 * repeats])
    )
    assert languages.languages[logits[2].argmax()] == "or"
    assert subword_counts[2] == repeats * (subword_counts[0] + 2 * subword_counts[1])
    clean_score, toxic_score = toxicity.scores(
        pa.array([prefix * repeats, prefix * repeats + "nitwit"])
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_are_independent_of_batch_size(languages, toxicity, monkeypatch):
    rng = random.Random(10)
    spelled_out = " ".join(sentence(rng, " ".join(insult)) for insult in INSULTS)
    texts = pa.array(
        [
            spelled_out,
            generate_prose("él", 200, rng),
            generate_prose("ka", 200, rng).replace(" ", "/"),
        ]
    )
    averages = languages.averages(texts)
    scores = toxicity.scores(texts[:2])
    monkeypatch.setattr("comptoir.llm.language.PART_BYTES", 150)
    monkeypatch.setattr("comptoir.llm.toxicity.PART_BYTES", 150)
    for actual, expected in zip(languages.averages(texts), averages):
        assert np.allclose(actual, expected, atol=1e-5)
    assert np.allclose(toxicity.scores(texts[:2]), scores, rtol=1e-9)


def test_very_long_word_is_classified_in_bounded_memory(languages, monkeypatch):
    monkeypatch.setattr("comptoir.llm.language.PART_BYTES", 1 << 16)
    texts = pa.array(["élaëfé" * 400_000])
    tracemalloc.start()
    logits, _, _ = languages.averages(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert languages.languages[logits.argmax()] == "él"
    assert peak < 30 << 20


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = create_dataframe(
        spark, LABELLED_SCHEMA, [(1, "kari muta", None), (2, "17", None)]
    )
    result_df = identify_languages(docs_df, fit_language_model(docs_df)).drop(
        "text", "lang"
    )
    assert collect_sorted_rows(result_df) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]


def test_subsequence_kernel_matches_brute_force():
    def build_feature_vector(word):
        weights = Counter()
        for positions in combinations(
            range(len(word) + 2), subsequences.SUBSEQUENCE_LENGTH
        ):
            if (
                gaps := positions[-1]
                - positions[0]
                + 1
                - subsequences.SUBSEQUENCE_LENGTH
            ) <= subsequences.MAX_GAPS:
                weights["".join(f"<{word}>"[position] for position in positions)] += (
                    subsequences.GAP_WEIGHT**gaps
                )
        return Counter(
            {
                key: weight / np.linalg.norm(list(weights.values()))
                for key, weight in weights.items()
            }
        )

    rng = random.Random(6)
    words = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(1100)]
    vectors = list(map(build_feature_vector, words))
    cosines = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors[:12]]
            for left in vectors
        ]
    )
    landmarks = LandmarkIndex(pa.array(words[:12]))
    actual = np.zeros_like(cosines)
    word_indices, landmark_indices, similarities = landmarks.similarities(
        pa.array(words)
    )
    actual[word_indices, landmark_indices] = similarities
    assert np.allclose(
        actual,
        np.where(
            cosines >= subsequences.MIN_COSINE_SIMILARITY,
            cosines**subsequences.KERNEL_DEGREE,
            0,
        ),
    )
    assert (
        set(word_indices)
        <= set(landmarks.within_reach(pa.array(words)))
        < set(range(len(words)))
    )


@pytest.mark.parametrize(
    "disguise",
    [
        str,
        str.upper,
        ".".join,
        " ".join,
        lambda word: f"ka,{word}$$$",
        lambda word: f"{word[:2]}*{word[2:]}",
        lambda word: f"{word[:3]}x{word[3:]}",
        lambda word: word[:2] + word[1:],
        lambda word: f"{word[:3]} {word[3:]}",
        lambda word: f"{word[:2]} {word[2:4]} - {word[4:]}",
        lambda word: f"{word[:2]}x{word[2:4]}x{word[4:]}",
        lambda word: word[:2] + word[2] * 6 + word[3:],
        "x".join,
        lambda word: f"{word[:1]}x{word[1:3]} {word[3:]}",
    ],
)
def test_detects_obfuscated_insults(toxicity, disguise):
    # The obfuscated insults are synthetic test data.
    rng = random.Random(7)
    texts = [sentence(rng, disguise(insult)) for insult in INSULTS * 10]
    assert (toxicity.scores(pa.array(texts)) >= 0.5).mean() >= 0.95


def test_benign_words_resembling_insults_are_not_flagged():
    # The sentences and the obfuscated insults are synthetic test data.
    rng = random.Random(10)
    labels = np.arange(1000) % 5 == 0
    benign = ["block head", "durance"]
    texts = [
        sentence(rng, rng.choice(INSULTS if is_toxic else [*benign, *SYLLABLES["ka"]]))
        for is_toxic in labels
    ]
    model = fit_on_sample(pa.array(texts), labels, ToxicityTrainingConfig())
    assert (model.scores(pa.array([*benign, "du. nce", "du", "nce"])) < 0.5).all()
    assert np.allclose(
        model.scores(pa.array(["du nce", "dxunxce", "du-nce"])),
        model.scores(pa.array(["dunce"])),
    )


def test_clean_and_edge_case_texts_are_not_flagged(spark, toxicity):
    rng = random.Random(8)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(generate_prose(lang, 400, rng) for lang in list(SYLLABLES) * 20),
        ],
    )
    scored_df = score_toxicity(
        with_conflicting_columns(docs_df, "score", "predicted"), toxicity
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in scored_df.collect()
    )


def test_learns_toxic_sentences_from_document_level_labels():
    rng = random.Random(9)
    labels = np.arange(900) % 8 == 0
    texts = [
        generate_prose(rng.choice(list(SYLLABLES)), rng.randint(30, 400), rng)
        for _ in labels
    ]
    texts = pa.array(
        insert_words(text, rng.choices(INSULTS, k=3 * is_toxic), rng)
        for text, is_toxic in zip(texts, labels)
    )
    model = fit_on_sample(texts[:500], labels[:500], ToxicityTrainingConfig())
    assert ((model.scores(texts[500:]) >= 0.5) == labels[500:]).mean() >= 0.995


@pytest.mark.parametrize(
    "texts", [["1", "2"], ["same words", "same words"], ["a", "b"], [".", "\n"]]
)
def test_degenerate_training_data_produces_valid_scores(texts):
    for labels in ([True, False], [False, False], [True, True]):
        scores = fit_on_sample(
            pa.array(texts), np.array(labels), ToxicityTrainingConfig()
        ).scores(pa.array(["", *texts]))
        assert scores[0] < 0.5 and ((0 <= scores) & (scores <= 1)).all()
