"""Offline funding forecast models, intended for research rather than the live radar.

Both models use a time-based train/test split with a cutoff one day before the data ends. To avoid
label leakage, an example is used for training only if its outcome also precedes the cutoff.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    lag,
    lit,
    signum,
    try_divide,
)

from carrylens.config import EXTREME_APY
from carrylens.functions.clock import (
    DAY,
    HOUR,
    resolve_now,
    shift_timestamp,
    steps_since_unix_epoch,
)
from carrylens.operators.frames import create_local_df
from carrylens.operators.series import get_hourly_closes
from carrylens.schema import DOUBLE, SERIES_KEY, STRING, columns
from carrylens.session import cached
from carrylens.sources.table import save

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 0.01

_SERIES_FEATURES = ("level", "previous_level", "day_mean")
_CONTEXT_FEATURES = (*_SERIES_FEATURES, *[f"peer_{name}" for name in _SERIES_FEATURES])
_EXAMPLE_COLUMNS = (*SERIES_KEY, "hour_start", "apy_close")


class ModelEvaluation(NamedTuple):
    """Test set predictions and their evaluation metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def build_examples(funding: DataFrame, horizon_h: int) -> DataFrame:
    """Build point-in-time features for each hourly close with a target ``horizon_h`` hours ahead.

    The target is ``apy_actual``. Features are the current close, the previous close, the trailing
    24-hour mean, and the average of each across the symbol's other venues. Missing lag or peer
    features fall back to the series' own values.
    """
    series_window = Window.partitionBy("symbol_canonical", "exchange").orderBy("hour")
    peer_window = Window.partitionBy("hour", "symbol_canonical")

    def peer_mean(name: str) -> Column:
        peer_sum = F.sum(name).over(peer_window) - col(name)
        return coalesce(
            try_divide(peer_sum, F.count("*").over(peer_window) - 1), col(name)
        )

    return (
        get_hourly_closes(funding)
        .withColumns(
            {
                "hour": steps_since_unix_epoch("hour_start", HOUR),
                "level": col("apy_close"),
            }
        )
        .withColumns(
            {
                "apy_actual": F.max("apy_close").over(
                    series_window.rangeBetween(horizon_h, horizon_h)
                ),
                "previous_level": coalesce(lag("level").over(series_window), "level"),
                "day_mean": avg("level").over(series_window.rangeBetween(-23, 0)),
            }
        )
        .withColumns({f"peer_{name}": peer_mean(name) for name in _SERIES_FEATURES})
        .where(col("apy_actual").isNotNull())
        .select(*_EXAMPLE_COLUMNS, "apy_actual", *_CONTEXT_FEATURES)
    )


def forecast_apy(
    funding: DataFrame,
    output_dir: str,
    *,
    now: datetime | None = None,
    horizon_h: int = 2,
) -> ModelEvaluation:
    """Forecast each series' APY ``horizon_h`` hours ahead using ridge regression.

    Writes ``model``, ``predictions`` and ``quality`` to the new directory ``output_dir``. Metrics
    include a no-change baseline, which is also the forecast when there is no training data.
    """
    labelled_df = build_examples(funding, horizon_h).withColumn(
        "label", col("apy_actual")
    )
    with cached(labelled_df) as examples:
        train_df, test_df = _split(examples, now, horizon_h)
        model = _fit_and_save_model(
            LinearRegression(regParam=_RIDGE_PENALTY),
            train_df,
            _CONTEXT_FEATURES,
            output_dir,
        )
        scored_df = model.transform(test_df) if model else test_df
        forecast = col("prediction" if model else "apy_close").alias("apy_forecast")
        predictions = save(
            scored_df.select(*_EXAMPLE_COLUMNS, "apy_actual", forecast),
            f"{output_dir}/predictions",
        )

    def mean_squared_error(prediction_col: str) -> Column:
        return avg((col(prediction_col) - col("apy_actual")) ** 2)

    metrics = predictions.agg(
        F.count("*").cast("double").alias("examples"),
        mean_squared_error("apy_forecast").alias("mean_squared_error"),
        mean_squared_error("apy_close").alias("no_change_mean_squared_error"),
    )
    return _save_evaluation(predictions, metrics.first().asDict(), output_dir)


def predict_persistence(
    funding: DataFrame,
    output_dir: str,
    *,
    now: datetime | None = None,
    horizon_h: int = 4,
    abs_apy: float = EXTREME_APY,
) -> ModelEvaluation:
    """Predict whether an anomaly is present ``horizon_h`` hours later using logistic regression.

    Writes ``model``, ``predictions`` and ``quality`` to the new directory ``output_dir``.
    If there is no training data, every probability is 0.5.
    """
    direction = signum("apy_close")
    # Normalize the sign and apply log-like (asinh) scaling so both directions train one model.
    features = {
        name: asinh(direction * col(name) / abs_apy) for name in _CONTEXT_FEATURES
    }
    features["jump"] = asinh(F.abs(col("level") - col("previous_level")) / abs_apy)
    persisted = direction * col("apy_actual") >= abs_apy
    labelled_df = (
        build_examples(funding, horizon_h)
        .where(F.abs("apy_close") >= abs_apy)
        .withColumns(
            {**features, "persisted": persisted, "label": persisted.cast("double")}
        )
    )
    with cached(labelled_df) as examples:
        train_df, test_df = _split(examples, now, horizon_h)
        estimator = LogisticRegression(
            family="binomial",
            regParam=_RIDGE_PENALTY,
            tol=1e-4,
            probabilityCol="chances",
        )
        model = _fit_and_save_model(estimator, train_df, tuple(features), output_dir)
        scored_df = model.transform(test_df) if model else test_df
        probability = vector_to_array(col("chances"))[1] if model else lit(0.5)
        predictions = save(
            scored_df.select(
                *_EXAMPLE_COLUMNS, "persisted", probability.alias("probability")
            ),
            f"{output_dir}/predictions",
        )

    eval_df = predictions.withColumn("label", col("persisted").cast("double"))
    count, positive_rate = eval_df.agg(
        F.count("*").cast("double"), avg("label")
    ).first()
    has_both_labels = positive_rate is not None and 0 < positive_rate < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(eval_df) if has_both_labels else None
    metrics = {"examples": count, "persisted_share": positive_rate, "roc_auc": roc_auc}
    return _save_evaluation(predictions, metrics, output_dir)


def _split(
    examples: DataFrame, now: datetime | None, horizon_h: int
) -> tuple[DataFrame, DataFrame]:
    cutoff = resolve_now(now).replace(minute=0, second=0, microsecond=0) - DAY
    train_df = examples.where(shift_timestamp("hour_start", horizon_h * HOUR) < cutoff)
    return train_df, examples.where(col("hour_start") >= cutoff)


def _fit_and_save_model(
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: tuple[str, ...],
    output_dir: str,
) -> PipelineModel | None:
    if train_df.isEmpty():
        log.warning(
            "no examples before the cutoff, so no model is fitted for %s", output_dir
        )
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(train_df).save(f"{output_dir}/model")
    # Reload: a freshly fitted model references its session, which can break task serialization.
    return PipelineModel.load(f"{output_dir}/model")


def _save_evaluation(
    predictions: DataFrame, metrics: dict[str, float | None], output_dir: str
) -> ModelEvaluation:
    log.info("held-out quality of %s: %s", output_dir, metrics)
    metrics_schema = columns(measure=STRING, value=DOUBLE)
    save(
        create_local_df(predictions.sparkSession, metrics.items(), metrics_schema),
        f"{output_dir}/quality",
    )
    return ModelEvaluation(predictions, metrics)
