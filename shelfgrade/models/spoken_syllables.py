"""Predict a word's syllable count from its spelling.

Each vowel group contributes a learned number of syllables, and the word's suffix adds a learned
correction. This captures both split vowels ("li-on") and silent ones ("stone", "stoned").
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    greatest,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    reverse,
    rint,
    size,
)

from shelfgrade.functions.text import count_hyphenated_syllables
from shelfgrade.models.linear import role
from shelfgrade.workspace import materialize

_VOWELS = "aeiouyàáâãäåæèéêëìíîïòóôõöøœùúûüýÿ"
# Number of hash buckets, far more than the number of distinct features in a language.
_NUM_FEATURES = 1 << 16
_RIDGE_PENALTY = 0.001


def predict_syllables(word_counts: DataFrame, hyphenations: DataFrame) -> DataFrame:
    """Predict syllable counts for every word in ``word_counts`` or the hyphenation dictionary.

    Three sixteenths of the dictionary, selected by word hash, are held out as the ``test`` split.
    """
    is_holdout = md5("word").substr(1, 1).isin("0", "1", "2")
    labels = hyphenations.select(
        "word", count_hyphenated_syllables("divided").alias("label")
    )
    examples = word_counts.join(labels, "word", "full_outer").fillna({"occurrences": 0})
    # Floating-point sums depend on task completion order. Rounding keeps the result reproducible.
    prediction = size(_extract_vowel_groups()) + F.round("correction", 4)
    return _with_correction(examples, labels.filter(~is_holdout)).select(
        "word",
        "occurrences",
        role(is_holdout).alias("role"),
        "label",
        greatest(rint(prediction), lit(1)).cast("int").alias("predicted_syllables"),
    )


def _extract_vowel_groups() -> Column:
    return regexp_extract_all("word", lit(f"[{_VOWELS}]+"), 0)


def _extract_features() -> Column:
    """Return a word's vowel groups and, if it has several, the suffix after the second-to-last group."""
    # Anchoring the match at the start of the reversed word keeps it linear in the word's length.
    suffix_pattern = rf"\A([^{_VOWELS}]*+[{_VOWELS}]++[^{_VOWELS}]++)[{_VOWELS}]"
    suffix = reverse(regexp_extract(reverse("word"), suffix_pattern, 1))
    return array_append(_extract_vowel_groups(), concat(lit("-"), suffix))


def _with_correction(words: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``correction``, the predicted difference between a word's syllable count and vowel group count."""
    hasher = HashingTF(numFeatures=_NUM_FEATURES, inputCol="cues", outputCol="features")
    residual = (col("label") - size(_extract_vowel_groups())).alias("surplus")
    examples = materialize(
        hasher.transform(
            train_df.select(_extract_features().alias("cues"), residual)
        ).drop("cues")
    )
    min_residual, max_residual = examples.agg(
        F.min("surplus"), F.max("surplus")
    ).first()
    if min_residual == max_residual:
        return words.withColumn("correction", lit(min_residual or 0))
    ridge = LinearRegression(
        labelCol="surplus", predictionCol="correction", regParam=_RIDGE_PENALTY
    )
    return ridge.fit(examples).transform(
        hasher.transform(words.withColumn("cues", _extract_features()))
    )
