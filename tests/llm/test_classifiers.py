"""Tests for quality rules and language profiles, including accuracy on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, when

from shelfgrade.llm import jobs, languages, quality
from shelfgrade.llm.decision_lists import first_matching_rule, learn_rules
from tests.support.tables import assert_same_rows


def test_learned_quality_rules_match_held_out_labels(spark, data_root):
    documents, labels = (
        jobs.read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(documents, labels.where("doc_id % 2 = 0"))
    assert rules == quality.learn_quality_rules(
        documents.repartition(3), labels.where("doc_id % 2 = 0")
    )
    predictions = quality.evaluate_quality(documents, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = (
        predictions.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rate_by_label = dict(keep_rates.collect())
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_learns_conjunction_and_second_rule_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.6) & (features.b < 0.5) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules(features[:4000], noisy_labels[:4000])
    assert 2 <= len(rules) <= 4
    matches_rule = first_matching_rule(
        rules, {name: col(name) for name in features}
    ).isNotNull()
    predictions = [
        row[0]
        for row in spark.createDataFrame(features[4000:]).select(matches_rule).collect()
    ]
    assert np.mean(predictions == true_labels[4000:]) > 0.98


def test_rules_learned_from_random_labels_reject_few_rows():
    rng = np.random.default_rng(2)
    features = pd.DataFrame(rng.random((3000, 4)), columns=list("abcd"))
    rules = learn_rules(features, rng.random(3000) < 0.1)
    assert sum(rule.holds(features).sum() for rule in rules) < 15


def test_predicts_held_out_languages_without_label_leakage(spark, data_root, tmp_path):
    root = str(data_root / "sf0.01")
    documents = jobs.read_table(spark, root)
    report = jobs.report_languages(spark, root)
    predictions = documents.join(report, "doc_id")
    assert (
        predictions.where("held_out").agg(avg(expr("int(lang = lang_pred)"))).first()[0]
        > 0.95
    )
    mislabeled = predictions.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    mislabeled.select(*documents.columns).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(jobs.report_languages(spark, str(tmp_path)), report)


@pytest.mark.parametrize("gram_length", [1, 3, 4])
def test_text_vector_is_sum_of_ngram_hypervectors(gram_length):
    encoder = languages.Encoder(64, gram_length)
    padding = " " * (gram_length - 1)
    normalized = f"{padding}été  à la 漢{padding}"
    expected = np.zeros(64)
    for start in range(len(normalized) - gram_length + 1):
        if (ngram := normalized[start : start + gram_length]).strip():
            signs = [
                np.roll(1.0 - 2 * encoder.letter_bits(letter), shift)
                for shift, letter in enumerate(ngram)
            ]
            expected += np.prod(signs, axis=0)
    texts = pa.array([b"other", "Été, à LA1漢".encode(), b""])
    assert encoder.bundle(texts, np.arange(3), 3)[1:].tolist() == [
        expected.tolist(),
        [0] * 64,
    ]


def test_long_ngrams_over_large_alphabet_do_not_affect_other_rows():
    encoder = languages.Encoder(64, gram_length=5)
    ascii_text = b"plain words,      plain words"
    ideographs = "".join(map(chr, range(0x4E00, 0x4E00 + 8000))).encode()
    vectors = encoder.bundle(pa.array([ideographs, ascii_text]), np.arange(2), 2)
    assert (
        vectors[0].any()
        and vectors[1:].tolist()
        == encoder.bundle(pa.array([ascii_text]), np.arange(1), 1).tolist()
    )


def test_ties_resolve_to_first_language_and_empty_profiles_predict_undetermined(spark):
    examples = spark.createDataFrame(
        [("b", "same"), ("a", "same"), ("c", "123")], "lang string, text string"
    )
    profiles = languages.fit_language_profiles(examples)
    predictions = languages.identify_languages(examples, profiles).select("lang_pred")
    assert profiles.languages == ("a", "b") and [
        row[0] for row in predictions.collect()
    ] == ["a", "a", "und"]
    untrained_predictions = languages.identify_languages(
        examples, languages.fit_language_profiles(examples.limit(0))
    )
    assert_same_rows(
        untrained_predictions.select("lang_pred", "score"), [("und", 0.0)] * 3
    )
