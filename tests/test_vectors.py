"""Sparse vector terms are matched only within the same row."""

from shelfgrade.functions.vectors import shared_terms

VECTOR_SCHEMA = "array<struct<keyword string, weight double>>"


def test_shared_terms_multiplies_weights_of_matching_keywords(spark):
    vector_a = [("sea", 2.0), ("ship", 3.0), ("whale", 5.0)]
    vector_b = [("whale", 7.0), ("land", 1.0), ("sea", 0.5)]
    rows = [
        (vector_a, vector_b),
        (vector_a, []),
        (None, vector_b),
        ([("land", 1.0)], vector_a),
        (vector_b, vector_b[:1]),
    ]
    pairs_df = spark.createDataFrame(
        rows, f"own {VECTOR_SCHEMA}, other {VECTOR_SCHEMA}"
    ).coalesce(1)
    actual = [
        terms for (terms,) in pairs_df.select(shared_terms("own", "other")).collect()
    ]
    assert actual == [[(1.0, "sea"), (35.0, "whale")], [], [], [], [(49.0, "whale")]]
    assert pairs_df.filter("own IS NULL").select(
        shared_terms("own", "own")
    ).first() == ([],)
