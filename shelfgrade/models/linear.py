"""Ridge regression whose predictions are plain column expressions."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, when

# Floating-point sums depend on task completion order. Rounding keeps the coefficients reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """Fitted linear model with an intercept and one weight per feature."""

    intercept: float
    weights: list[float]


def fit_ridge(train_df: DataFrame, reg_param: float) -> LinearModel:
    """Regress ``label`` on the ``features`` vector in one distributed pass. ``train_df`` must not be empty."""
    model = LinearRegression(solver="normal", regParam=reg_param).fit(train_df)
    weights = [
        round(float(weight), _DECIMALS) for weight in model.coefficients.toArray()
    ]
    return LinearModel(round(model.intercept, _DECIMALS), weights)


def role(is_holdout: Column) -> Column:
    """Return the dataset split: ``unlabelled`` if ``label`` is null, ``test`` if held out, else ``train``."""
    return (
        when(isnull("label"), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
