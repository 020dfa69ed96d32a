"""Linear models fitted with MLlib and scored with a plain column expression, in batch or streaming."""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize

# A small ridge penalty keeps the normal equations solvable when terms are collinear or constant.
_RIDGE = 1e-4


class LinearModel(NamedTuple):
    """An intercept and a weight for each SQL term. The intercept is None if there was no training data."""

    intercept: float | None
    weights: dict[str, float]

    @classmethod
    def fit(cls, training_df: DataFrame, terms: list[str]) -> "LinearModel":
        """Fit weighted least squares on rows that hold a group's mean ``label`` and its count of ``trips``.

        Null terms are treated as 0. Pre-aggregating similar trips keeps the cost independent of trip volume.
        """
        training_df = materialize(training_df)
        if training_df.isEmpty():
            return cls(None, {})
        features = array_to_vector(
            expr(f"array({', '.join(map(_double_or_zero_sql, terms))})")
        )
        regression = LinearRegression(
            solver="normal", regParam=_RIDGE, weightCol="trips"
        )
        model = regression.fit(training_df.withColumn("features", features))
        return cls(
            model.intercept, dict(zip(terms, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, folder: Folder) -> "LinearModel":
        """Load a model written to ``folder`` by ``save``."""
        return cls(**folder.read_note())

    def save(self, folder: Folder) -> None:
        """Save the model as a JSON document in ``folder``, which must not already contain one."""
        folder.write_note(self._asdict())

    def predict(self) -> Column:
        """Build the prediction expression from the terms' columns; null if there was no training data."""
        weighted_terms = [
            f"{weight!r}D * {_double_or_zero_sql(term)}"
            for term, weight in self.weights.items()
        ]
        return lit(self.intercept) + expr(" + ".join(["0D", *weighted_terms]))


def _double_or_zero_sql(term: str) -> str:
    return f"coalesce(double({term}), 0)"
