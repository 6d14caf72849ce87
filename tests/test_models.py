"""Test that trained models are accurate on held-out data and produce reproducible results."""

import math
import re
import textwrap
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, md5, when

from shelfgrade.models import grades, levels, notices, spoken_syllables
from shelfgrade.operators import topics
from shelfgrade.operators.passages import score_bodies
from shelfgrade.operators.scoring import add_scores
from shelfgrade.operators.syllables import VowelGroups
from shelfgrade.operators.vocabulary import build_word_vocabulary
from shelfgrade.plans import learning, recommendations
from shelfgrade.plans.corpus import Corpus
from shelfgrade.plans.learning_sql import LABELLED_WORDS
from shelfgrade.plans.scoring_sql import SCORE_CORPUS
from shelfgrade.workspace import materialize
from tests.support.tables import assert_same_rows, run_sql, read_table_rows

COUNTS_SCHEMA = (
    "book_id bigint, sentence_count bigint, word_count bigint, syllables_count bigint"
)


@pytest.fixture(scope="module")
def corpus(spark, data_root) -> Corpus:
    return Corpus(spark, str(data_root / "sf0.01"))


def get_scored_books(root: str) -> dict[int, dict]:
    return {int(book["id"]): book for book in run_sql(root, SCORE_CORPUS).to_pylist()}


def get_teacher_labels(root: str) -> dict[int, float]:
    grades_by_book = defaultdict(list)
    for book_id, grade in read_table_rows(root, "level_labels"):
        if grade in range(1, 17):
            grades_by_book[book_id].append(grade)
    return {
        book_id: float(np.mean(values)) for book_id, values in grades_by_book.items()
    }


def rms(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def test_fitted_formula_matches_least_squares_solution(spark, archive):
    labels = get_teacher_labels(archive)
    books = {
        book_id: book
        for book_id, book in get_scored_books(archive).items()
        if book_id in labels
    }
    expected = (0, *[None] * 5)
    if books:
        sentences, words, syllables, grade = np.array(
            [list(book.values())[1:5] for book in books.values()]
        ).T
        features = np.column_stack(
            [np.ones(len(sentences)), words / sentences, syllables / words]
        )
        target = [labels[book_id] for book_id in books]
        weights = np.linalg.lstsq(features, target)[0]
        expected = (
            len(books),
            *weights.tolist(),
            rms(features @ weights - target),
            rms(grade - target),
        )
    assert_same_rows(learning.fit_grade_formula(spark, archive), [expected])


@pytest.mark.parametrize(
    "counts",
    [
        [(1, 7, 9), (2, 9, 20)],
        [(3, 10, 11), (3, 10, 17), (9, 30, 77), (6, 20, 21)],
        [(3, 7, 49), (3, 11, 121), (3, 13, 169), (3, 17, 289)],
    ],
    ids=["two books", "constant sentence length", "measures on a line"],
)
def test_rank_deficient_fit_returns_null_weights(spark, counts):
    books = add_scores(
        spark.createDataFrame(
            [(n, *row) for n, row in enumerate(counts)], COUNTS_SCHEMA
        )
    )
    labels = spark.createDataFrame(
        [(n, 1 + n * n) for n in range(4)], "book_id bigint, grade int"
    )
    fit = grades.fit_formula(books, labels).first()
    assert fit[:5] == (len(counts), None, None, None, None) and fit.formula_rmse > 0


def test_predicts_grade_in_valid_range_for_every_book(spark, archive):
    labels = get_teacher_labels(archive)
    rows = learning.predict_reading_level(spark, archive).collect()
    expected = [
        (
            book_id,
            (
                "unlabelled"
                if book_id not in labels
                else "train" if book_id % 5 else "test"
            ),
            labels.get(book_id),
        )
        for book_id in get_scored_books(archive)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(1 <= row.predicted_grade <= 16 for row in rows)


def test_grade_model_beats_mean_baseline_without_label_leakage(spark, data_root):
    corpus = Corpus(spark, str(data_root / "sf0.1"))
    books = materialize(corpus.scored(grades.style_features))
    labels = corpus.read("level_labels")
    rows = grades.predict_grades(books, labels).collect()
    train_mean = np.mean([row.label for row in rows if row.role == "train"])
    held_out = [row for row in rows if row.role == "test"]
    baseline_rmse = rms([row.label - train_mean for row in held_out])
    assert (
        rms([row.label - row.predicted_grade for row in held_out]) < 0.6 * baseline_rmse
    )
    corrupted_labels = labels.withColumn(
        "grade", when(col("book_id") % 5 == 0, 16).otherwise(col("grade"))
    )
    rerun = grades.predict_grades(books.repartition(3), corrupted_labels).select(
        "book_id", "predicted_grade"
    )
    assert dict(rerun.collect()) == {row.book_id: row.predicted_grade for row in rows}


def test_grade_model_handles_single_training_example(spark):
    texts = spark.createDataFrame(
        [(1, "A cat."), (2, ""), (5, "1 2 3")], "book_id bigint, text string"
    )
    labels = spark.createDataFrame([(1, 3)], "book_id bigint, grade int")
    rows = grades.predict_grades(
        grades.style_features(texts, VowelGroups()), labels
    ).collect()
    assert [row.predicted_grade for row in rows] == [3.0] * 3


def test_predicts_syllable_count_for_every_word(spark, archive):
    rows = learning.learn_syllable_counts(spark, archive).collect()
    assert_same_rows([row[:4] for row in rows], run_sql(archive, LABELLED_WORDS))
    assert all(row.predicted_syllables >= 1 for row in rows)


def test_syllable_model_is_accurate_without_label_leakage(corpus):
    words = build_word_vocabulary(corpus.read("book_texts"))
    divisions = corpus.read("word_divisions")
    rows = spoken_syllables.predict_syllables(words, divisions).collect()
    assert (
        np.mean(
            [row.label == row.predicted_syllables for row in rows if row.role == "test"]
        )
        > 0.95
    )
    corrupted_labels = divisions.withColumn(
        "divided", when(md5("word") < "3", "a-b").otherwise(col("divided"))
    )
    rerun = spoken_syllables.predict_syllables(words, corrupted_labels.repartition(3))
    assert dict(rerun.select("word", "predicted_syllables").collect()) == {
        row.word: row[-1] for row in rows
    }


def test_reading_levels_converge_to_k_means_optimum(spark, archive):
    books = get_scored_books(archive)
    rows = sorted(learning.cluster_reading_levels(spark, archive).collect())
    assert [row.book_id for row in rows] == sorted(books)
    if not books:
        return
    points, cluster_ids = np.array([row[1:3] for row in rows]), np.array(
        [row.level - 1 for row in rows]
    )
    assert set(cluster_ids) == set(range(5))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert (
        np.square(points - centroids[cluster_ids]).sum()
        <= 0.6 * np.square(points).sum()
    )
    book_grades = np.array([books[row.book_id]["grade_level"] for row in rows])
    assert np.all(
        np.diff(
            [book_grades[cluster_ids == cluster_id].mean() for cluster_id in range(5)]
        )
        >= 0
    )


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_cluster_count_matches_distinct_points_up_to_max_levels(spark, distinct_points):
    lengths = [10, 11, 12, 13, 14, 100_000][:distinct_points]
    counts = [
        (n, 1, word_count, word_count)
        for n, word_count in enumerate([10] * 50 + lengths)
    ]
    books = add_scores(spark.createDataFrame(counts, COUNTS_SCHEMA))
    rows = levels.cluster_levels(books).collect()
    assert {row.level for row in rows} == set(range(1, min(distinct_points, 5) + 1))
    assert len({row[1:] for row in rows}) == distinct_points
    assert sorted(levels.cluster_levels(books.repartition(3)).collect()) == sorted(rows)


def test_licence_trimming_applies_only_to_books_missing_a_marker(spark, archive):
    bodies = score_bodies(Corpus(spark, archive).texts(), VowelGroups()).filter(
        "markers != 'both'"
    )
    untrimmed = {row.book_id: row for row in bodies.collect()}
    rows = learning.find_unmarked_licence(spark, archive).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (book_id, row.markers) for book_id, row in untrimmed.items()
    )
    for row in rows:
        assert row.word_count <= untrimmed[row.book_id].word_count
        assert row.header_lines == 0 or row.markers != "start"
        assert row.footer_lines == 0 or row.markers != "end"


@pytest.mark.parametrize("rewrapped", [False, True], ids=["as printed", "rewrapped"])
def test_detects_licence_notices_after_markers_are_removed(spark, corpus, rewrapped):
    books = dict(corpus.texts().select("book_id", "text").collect())
    parts_by_book = {
        book_id: re.split(r"(?m)^\*\*\* *(?:START|END) OF.*", text)
        for book_id, text in books.items()
    }
    held_out = {
        book_id: parts
        for book_id, parts in parts_by_book.items()
        if len(parts) == 3 and book_id % 3 == 0
    }
    for book_id, (header, body, footer) in held_out.items():
        books[book_id] = (
            header + body + (textwrap.fill(footer, 25) if rewrapped else footer)
        )
    texts = spark.createDataFrame(list(books.items()), "book_id bigint, text string")
    word_counts = dict(
        notices.rescore_unmarked(texts, VowelGroups())
        .select("book_id", "word_count")
        .collect()
    )
    exact_matches = [
        word_counts[book_id] == body.strip().count(" ") + 1
        for book_id, (_, body, _) in held_out.items()
    ]
    assert len(exact_matches) > 50 and np.mean(exact_matches) > 0.95


def test_detects_licence_notices_despite_vocabulary_overlap_with_body(spark):
    # The licence text is synthetic test data.
    header = "You may copy this book and give it to all who ask\nunder the terms of the licence."
    footer = "The shelf gives no warranty of any kind for the text."
    common_words = "the of and to it you who all for no any this".split()
    rare_words = "may copy book give ask under kind gives".split() + [
        a + b for a in "bcdfghk" for b in "aeiou"
    ]
    rng = np.random.default_rng(4)

    def generate_line() -> str:
        return " ".join([*rng.choice(common_words, 5), *rng.choice(rare_words, 5)])

    bodies = ["\n".join(generate_line() for _ in range(60)) for _ in range(40)]
    books = [
        (
            book_id,
            "\n".join(
                [
                    header,
                    "*** START OF" * (book_id < 30),
                    body,
                    "*** END OF" * (book_id < 30),
                    footer,
                ]
            ),
        )
        for book_id, body in enumerate(bodies)
    ]
    texts = spark.createDataFrame(
        [*books, (99, bodies[0])], "book_id bigint, text string"
    )
    trimmed = notices.rescore_unmarked(texts, VowelGroups()).select(
        "book_id", "header_lines", "footer_lines"
    )
    assert_same_rows(
        trimmed, [*((book_id, 2, 1) for book_id in range(30, 40)), (99, 0, 0)]
    )


def test_recommendations_are_other_books_within_one_grade(spark, archive):
    books = get_scored_books(archive)
    recommendations_by_book = defaultdict(list)
    for row in sorted(recommendations.similar_books_at_level(spark, archive).collect()):
        assert (
            abs(
                books[row.book_id]["grade_level"]
                - books[row.similar_book_id]["grade_level"]
            )
            <= 1
        )
        recommendations_by_book[row.book_id].append(row)
    for book_id, rows in recommendations_by_book.items():
        assert [row.place for row in rows] == list(range(1, 6))[: len(rows)]
        assert len({book_id, *(row.similar_book_id for row in rows)}) == len(rows) + 1


KEYWORDS_SCHEMA = "book_id bigint, grade_level double, keyword string, weight double"


def brute_force_nearest_neighbours(keywords, top_k: int) -> list[tuple]:
    vectors = defaultdict(dict)
    for book_id, grade, word, weight in keywords:
        vectors[book_id, grade][word] = weight
    rows = []
    for (book_id, grade), vector in vectors.items():
        candidates = [
            (
                -round(
                    sum(
                        vector[word] * other_vector[word]
                        for word in vector.keys() & other_vector.keys()
                    ),
                    9,
                ),
                other_id,
            )
            for (other_id, other_grade), other_vector in vectors.items()
            if other_id != book_id
            and abs(grade - other_grade) <= 1
            and vector.keys() & other_vector.keys()
        ]
        rows += [
            (book_id, rank, other_id, -neg_similarity)
            for rank, (neg_similarity, other_id) in enumerate(
                sorted(candidates)[:top_k], 1
            )
        ]
    return rows


def test_nearest_neighbours_match_brute_force(spark, large_scale):
    rng = np.random.default_rng(1)
    book_grades = rng.uniform(-1, 4, 120).tolist()
    keywords = [
        (book_id, book_grades[book_id], word, float(rng.integers(1, 6)))
        for book_id in range(120)
        for word in sorted({"everywhere", *map(str, rng.integers(0, 30, 3))})
    ]
    actual = topics.find_nearest_neighbours(
        spark.createDataFrame(keywords, KEYWORDS_SCHEMA), places=4
    )
    expected = brute_force_nearest_neighbours(keywords, 4)
    assert_same_rows(
        actual.select("book_id", "place", "similar_book_id", "similarity"), expected
    )


def test_exact_search_finds_neighbours_missed_by_approximate_search(spark, large_scale):
    rng, keywords = np.random.default_rng(4), []
    for book_id in range(150):
        words = rng.choice(40, rng.integers(1, 25), replace=False)
        weights, grade = rng.integers(1, 5, len(words)), int(rng.integers(-4, 12)) / 4
        unit_vector = (weights / np.linalg.norm(weights)).round(9).tolist()
        keywords += [
            (book_id, grade, str(word), weight)
            for word, weight in zip(words, unit_vector, strict=True)
        ]
    keywords += [(150, 30.0, "0", 1.0), (151, 31.0, "0", 1.0), (152, 50.0, "0", 1.0)]
    keywords_df = spark.createDataFrame(keywords, KEYWORDS_SCHEMA)
    expected = brute_force_nearest_neighbours(keywords, 3)
    approximate_rows, exact_rows = (
        topics.find_nearest_neighbours(keywords_df, 3, breadth=3, exact=exact)
        .select("book_id", "place", "similar_book_id")
        .collect()
        for exact in (False, True)
    )
    assert_same_rows(exact_rows, [row[:3] for row in expected])
    assert sorted(approximate_rows) != sorted(exact_rows)


def test_neighbours_are_within_one_grade_inclusive(spark):
    book_grades = enumerate([5.2, 6.0, 7.0, 8.01])
    keywords = spark.createDataFrame(
        [(*book, "whale", 1.0) for book in book_grades], KEYWORDS_SCHEMA
    )
    pairs = topics.find_nearest_neighbours(keywords, places=5).select(
        "book_id", "similar_book_id"
    )
    assert_same_rows(pairs, [(0, 1), (1, 0), (1, 2), (2, 1)])


def test_approximate_search_has_high_recall_on_full_books(corpus):
    keywords = materialize(
        topics.extract_book_keywords(materialize(corpus.scored(topics.describe_texts)))
    )
    expected = {
        (book_id, other_id)
        for book_id, _, other_id, _ in brute_force_nearest_neighbours(
            keywords.collect(), 5
        )
    }
    actual = {
        (row.book_id, row.similar_book_id)
        for row in topics.find_nearest_neighbours(keywords, 5).collect()
    }
    assert len(actual & expected) > 0.99 * len(expected)


def test_recommendations_share_synthetic_topic(spark):
    rng = np.random.default_rng(2)
    vocabulary = ["".join(rng.choice(list("bcdfghklmn"), 6)) for _ in range(660)]

    def generate_text(topic: int) -> str:
        words = [
            *rng.choice(vocabulary[60:], 180),
            *rng.choice(vocabulary[10 * topic : 10 * topic + 10], 20),
        ]
        return " ".join(words)

    books = [(book_id, generate_text(book_id % 6)) for book_id in range(90)]
    books += [(90, books[0][1]), (91, ""), (92, "1 2 3")]
    texts = spark.createDataFrame(books, "book_id bigint, text string")
    rows = sorted(
        topics.find_similar_books(topics.describe_texts(texts, VowelGroups())).collect()
    )
    assert len(rows) == 91 * 5
    assert np.mean([row.book_id % 6 == row.similar_book_id % 6 for row in rows]) > 0.95
    assert [row[1:] for row in rows if row.book_id == 90] == [
        row[1:] for row in rows if row.book_id == 0
    ]
