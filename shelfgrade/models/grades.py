"""Grade-level models trained on teacher-assigned book grades."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    size,
    sqrt,
    var_pop,
    when,
)

from shelfgrade.functions import scores
from shelfgrade.functions.arrays import evaluate_once, array_sum
from shelfgrade.functions.text import count_substring
from shelfgrade.models.linear import fit_ridge, role
from shelfgrade.operators.formulas import bodies, sum_over_words
from shelfgrade.operators.syllables import SyllableCounter
from shelfgrade.operators.vocabulary import add_word_list
from shelfgrade.workspace import materialize

LOWEST_GRADE, HIGHEST_GRADE = 1, 16
# Books whose id is divisible by this value are held out as the test set.
HOLDOUT_MODULUS = 5

_RIDGE_PENALTY = 0.01
# Treat two features as collinear, up to rounding error, if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def mean_labels(labels: DataFrame) -> DataFrame:
    """Return ``(book_id, label)`` with each book's mean grade, ignoring out-of-range grades."""
    valid_labels = labels.filter(col("grade").between(LOWEST_GRADE, HIGHEST_GRADE))
    return valid_labels.groupBy("book_id").agg(avg("grade").alias("label"))


def fit_formula(books: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with least-squares weights for sentence and word length, plus fitted and formula RMSE.

    The weights and the fitted RMSE are null if there is no unique solution.
    """
    examples = materialize(
        books.join(mean_labels(labels), "book_id").select(
            "label", "grade_level", *scores.COUNT_COLUMNS
        )
    )
    x, z = scores.readability_ratios().values()
    y = col("label")
    var_x = var_pop(x)
    var_z = var_pop(z)
    cov_xz = covar_pop(x, z)
    det = var_x * var_z - cov_xz * cov_xz
    is_full_rank = (
        (F.min(x) < F.max(x))
        & (F.min(z) < F.max(z))
        & (det > _COLLINEARITY_TOLERANCE * var_x * var_z)
    )
    divisor = when(is_full_rank, det)
    x_weight = (var_z * covar_pop(x, y) - cov_xz * covar_pop(z, y)) / divisor
    z_weight = (var_x * covar_pop(z, y) - cov_xz * covar_pop(x, y)) / divisor
    solution = examples.agg(
        (avg(y) - x_weight * avg(x) - z_weight * avg(z)).alias("intercept"),
        x_weight.alias("sentence_weight"),
        z_weight.alias("syllable_weight"),
    ).first()
    coefficients = {
        name: lit(value).cast("double") for name, value in solution.asDict().items()
    }
    prediction = (
        coefficients["intercept"]
        + coefficients["sentence_weight"] * x
        + coefficients["syllable_weight"] * z
    )
    return examples.agg(
        count("*").alias("books"),
        *(value.alias(name) for name, value in coefficients.items()),
        _root_mean_square(y - prediction).alias("fitted_rmse"),
        _root_mean_square(y - col("grade_level")).alias("formula_rmse"),
    )


def style_features(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Replace ``text`` with ``style``, an array of features computed from the book body.

    The features count actual words, so line wrapping and indentation do not affect them. They are
    capped so that outliers, such as a numeric table with no full stops, do not skew the fit.
    """
    word_count = col("length")
    sentence_count = col("sentences")

    def fraction_longer_than(num_letters: int) -> Column:
        return (
            sum_over_words(lambda word: length(word["word"]) > num_letters) / word_count
        )

    features = array(
        least(word_count / sentence_count, lit(50.0)),
        log1p(least(word_count / sentence_count, lit(200.0))),
        least(count_substring("text", ",") / sentence_count, lit(5.0)),
        least(
            sum_over_words(lambda word: length(word["word"])) / word_count, lit(14.0)
        ),
        least(sum_over_words(lambda word: word["syllables"]) / word_count, lit(5.0)),
        *map(fraction_longer_than, (3, 6, 9)),
        size("words") / word_count,
        log(word_count),
    )
    return (
        add_word_list(bodies(texts), syllables)
        .withColumn(
            "length", evaluate_once(greatest(array_sum("words.occurrences"), lit(1)))
        )
        .withColumn("style", features)
        .drop("text", "sentences", "words", "length")
    )


def predict_grades(books: DataFrame, labels: DataFrame) -> DataFrame:
    """Regress teacher grades on `style_features` using the training split, and predict a grade for every book."""
    is_holdout = col("book_id") % HOLDOUT_MODULUS == 0
    examples = materialize(
        books.select("book_id", "style")
        .join(mean_labels(labels), "book_id", "left")
        .withColumn("role", role(is_holdout))
    )
    train_df = examples.filter(col("role") == "train")
    prediction = lit((LOWEST_GRADE + HIGHEST_GRADE) / 2)
    if not train_df.isEmpty():
        model = fit_ridge(
            train_df.withColumn("features", array_to_vector("style")), _RIDGE_PENALTY
        )
        terms = (
            weight * col("style")[index] for index, weight in enumerate(model.weights)
        )
        prediction = sum(terms, lit(model.intercept))
    clipped_prediction = greatest(
        lit(LOWEST_GRADE), least(lit(HIGHEST_GRADE), prediction)
    )
    return examples.select(
        "book_id", "role", "label", clipped_prediction.alias("predicted_grade")
    )


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))
