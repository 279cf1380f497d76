"""Models that score a request using only the features available at intake.

All are regularized linear models on hashed categorical features. Feature hashing needs no
vocabulary, keeps the model size fixed, and lets categories unseen in training contribute nothing.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    log2,
    struct,
    weekday,
)

from curbledger.functions import dates
from curbledger.functions.flags import DUPLICATE, OPEN, has_status
from curbledger.operators.joins import join_by_key
from curbledger.spatial.incidents import DUPLICATE_PROXIMITY
from curbledger.spatial.neighbors import POINT_FIELDS, find_latest_neighbors
from curbledger.spatial.reach import select_valid_points, point_fields
from curbledger.storage import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

SLOW_AFTER_DAYS = 14

_WORKLOAD_FEATURES = (
    "type_desc",
    "method_received_desc",
    "location_zip_code",
    "weekday",
    "shift",
)
_REPEAT_FEATURES = ("method_received", "neighbor_age")
_NUM_HASHED_FEATURES = 1 << 16
_HOURS_PER_SHIFT = 4
# Pseudo-examples have no features, so a larger weight would bias the intercept toward their labels.
_PRIOR_WEIGHT = 0.001


@dataclass(frozen=True)
class IntakeModel:
    """Specification of a model that scores requests at intake.

    Attributes:
        estimator: Logistic regression for a binary label, linear for a ``log1p``-transformed one.
        features: The categorical feature columns.
        output: The name of the prediction column.
    """

    estimator: type[LinearRegression] | type[LogisticRegression]
    features: tuple[str, ...]
    output: str

    def train(self, labeled_df: DataFrame, folder: str) -> None:
        """Fit on the ``label`` column and save the model to ``folder``, which must not exist yet.

        Identical examples are first aggregated into weighted rows, so the cost of an iteration does
        not grow with the number of requests. One pseudo-example per label keeps the fit well
        defined on single-class or empty data.
        """
        prior_df = labeled_df.sparkSession.range(2, numPartitions=1).select(
            col("id").alias("label"), lit(_PRIOR_WEIGHT).alias("weight")
        )
        hasher = FeatureHasher(
            inputCols=list(self.features),
            categoricalCols=list(self.features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        weighted_df = self._merge(labeled_df).unionByName(
            prior_df, allowMissingColumns=True
        )
        with temporary_tables(labeled_df.sparkSession):
            train_df, total_weight = materialize_with_metrics(
                weighted_df, F.sum("weight")
            )
            estimator = self.estimator(
                weightCol="weight",
                regParam=1 / total_weight,
                standardization=False,
                tol=1e-4,
            )
            PipelineModel([hasher, estimator.fit(hasher.transform(train_df))]).save(
                folder
            )

    def score(self, df: DataFrame, folder: str) -> DataFrame:
        """Add predictions from the model saved in ``folder``. Only feature columns are required."""
        if self.estimator is LinearRegression:
            prediction = greatest(expm1("prediction"), lit(0.0))
        else:
            prediction = vector_to_array(col("probability"))[1]
        scored_df = PipelineModel.load(folder).transform(df)
        return scored_df.select(*df.columns, prediction.alias(self.output))

    def backtest(
        self, labeled_df: DataFrame, cutoff: datetime, folder: str
    ) -> DataFrame:
        """Train on the examples created before ``cutoff``; score the rest with the saved model."""
        is_train = col("created_date") < dates.timestamp_ntz_literal(cutoff)
        self.train(labeled_df.filter(is_train), folder)
        return self.score(labeled_df.filter(~is_train), folder)

    def _merge(self, labeled_df: DataFrame) -> DataFrame:
        weight = count("*").alias("weight")
        if self.estimator is LinearRegression:
            return labeled_df.groupBy(*self.features).agg(
                avg("label").alias("label"), weight
            )
        return labeled_df.groupBy(*self.features, "label").agg(weight)


DURATION_MODEL = IntakeModel(LinearRegression, _WORKLOAD_FEATURES, "predicted_days")
SLOW_CLOSURE_MODEL = IntakeModel(
    LogisticRegression, _WORKLOAD_FEATURES, "slow_probability"
)
DUPLICATE_MODEL = IntakeModel(
    LogisticRegression, _REPEAT_FEATURES, "duplicate_probability"
)


def with_time_features(requests: DataFrame) -> DataFrame:
    """Add the ``weekday`` and the four-hour ``shift`` in which each request was created."""
    created_date = col("created_date")
    shift = floor(hour(created_date) / _HOURS_PER_SHIFT)
    return requests.withColumns(
        {"weekday": weekday(created_date.cast("date")), "shift": shift}
    )


def with_neighbor_age(requests: DataFrame) -> DataFrame:
    """Add ``neighbor_age``: time since the last nearby request of the same type, or -1 if none.

    The age is bucketed on a log2 scale, starting with a one-hour bucket.
    """
    requests = materialize(requests)
    points_df = select_valid_points(requests)
    gap_hours = col("match.gap") / dates.MICROS_PER_HOUR
    ages_df = find_latest_neighbors(
        points_df, points_df, DUPLICATE_PROXIMITY, strictly_earlier=True
    ).select(
        struct("type_desc", *POINT_FIELDS).alias("point"),
        floor(log2(1 + gap_hours)).alias("neighbor_age"),
    )
    keyed_df = requests.withColumn("point", struct("type_desc", *point_fields()))
    return (
        join_by_key(keyed_df, ages_df, ["point"], "left")
        .drop("point")
        .fillna({"neighbor_age": -1})
    )


def predict_durations(requests: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Predict the days to close for each closed request created on or after ``cutoff``."""
    closed_df = with_time_features(requests.filter(col("case_duration_days") >= 0))
    labeled_df = closed_df.withColumn("label", log1p("case_duration_days"))
    return DURATION_MODEL.backtest(labeled_df, cutoff, folder).select(
        "request_id", "created_date", "case_duration_days", "predicted_days"
    )


def predict_slow_closures(
    requests: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Predict the probability of slow closure for requests old enough to have a known outcome."""
    created_date = col("created_date")
    duration_days = col("case_duration_days")
    as_of_date = lit(requests.agg(F.max(created_date.cast("date"))).first()[0])
    has_outcome = (
        dates.calendar_days_between(created_date, as_of_date) > SLOW_AFTER_DAYS
    )
    is_slow = has_status(OPEN) | (duration_days > SLOW_AFTER_DAYS)
    eligible_df = with_time_features(
        requests.filter((has_status(OPEN) | (duration_days >= 0)) & has_outcome)
    )
    labeled_df = eligible_df.withColumn("label", is_slow.cast("double"))
    return SLOW_CLOSURE_MODEL.backtest(labeled_df, cutoff, folder).select(
        "request_id", created_date, is_slow.alias("is_slow"), "slow_probability"
    )


@keeps_only_result
def predict_duplicates(requests: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Predict the probability that staff mark each request from ``cutoff`` on as a duplicate."""
    reports_df = requests.select(
        "request_id",
        "type_desc",
        "method_received",
        "created_date",
        "location_lat",
        "location_long",
        has_status(DUPLICATE).alias("is_duplicate"),
    )
    labeled_df = with_neighbor_age(reports_df).withColumn(
        "label", col("is_duplicate").cast("double")
    )
    return DUPLICATE_MODEL.backtest(labeled_df, cutoff, folder).select(
        "request_id", "created_date", "is_duplicate", "duplicate_probability"
    )
