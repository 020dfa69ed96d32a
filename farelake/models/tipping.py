"""Which card payers tip at least a fifth of the fare."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farelake.functions.values import finite_or_null
from farelake.storage.folders import Folder
from farelake.storage.workspace import materialize

CARD_PAYMENT_TYPE = 1

# All categories, so that trips that look alike can be counted together before the fit.
_FEATURES = {
    "_zone": "pulocationid",
    "_vendor": "vendorid",
    "_tariff": "ratecodeid",
    "_hours": "hour(pickup_time) div 2",
    "_fare": "floor(2 * log2(fare_amount))",
}
_NUM_HASHED_FEATURES = 1 << 14
# The variance of the normal prior on each weight, which shrinks the effects of rare zones.
_PRIOR_VARIANCE = 0.3


def card_payments(trips: DataFrame) -> DataFrame:
    """The trips whose tip is on record, marked ``generous`` or not. Cash tips are never recorded."""
    recorded = (
        (col("payment_type") == CARD_PAYMENT_TYPE)
        & (finite_or_null("fare_amount") > 0)
        & finite_or_null("tip_amount").isNotNull()
    )
    return trips.filter(recorded).withColumn(
        "generous", 5 * col("tip_amount") >= col("fare_amount") - 0.001
    )


def train(payments: DataFrame, folder: Folder) -> LogisticRegressionModel | None:
    """Fit a logistic regression to the payments per combination of features, and save it in ``folder``.

    Returns the model as loaded from there, rid of the training summary that holds on to the
    session and so cannot always be sent to executors. None if there are no payments.
    """
    label = col("generous").cast("double").alias("label")
    cells = materialize(_with_features(payments).groupBy(*_FEATURES, label).count())
    total = cells.agg(F.sum("count")).first()[0]
    if not total:
        return None
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / (_PRIOR_VARIANCE * total),
        standardization=False,
        tol=1e-4,
    )
    regression.fit(_hash_features(cells)).save(folder.path)
    return LogisticRegressionModel.load(folder.path)


def predict(model: LogisticRegressionModel | None, payments: DataFrame) -> DataFrame:
    """Add the ``probability`` of a generous tip, null without a model."""
    if model is None:
        return payments.withColumn("probability", lit(None).cast("double"))
    scored = model.transform(_hash_features(_with_features(payments)))
    return scored.select(
        *payments.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(payments: DataFrame) -> DataFrame:
    categories = [
        f"coalesce(string({term}), 'unknown') AS {name}"
        for name, term in _FEATURES.items()
    ]
    return payments.selectExpr("*", *categories)


def _hash_features(rows: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    ).transform(rows)
