"""Spark ML forecasts. Each model is trained on data before a cut-off date, saved to a new path, and scores the rest."""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlehouse.functions.candles import log_range, log_return
from candlehouse.operators.series import with_lookback_columns, with_position
from candlehouse.storage import stage

RANGE_DAYS = 5
RANGE_FEATURES = ["last_range", "mean_range"]
DIRECTION_FEATURES = ["return_1", "return_2", "return_3"]

# Probabilities are clipped to at least this distance from 0 and 1.
_MIN_PROBABILITY = 1e-12


def build_range_examples(bars: DataFrame) -> DataFrame:
    """Return the ``actual`` log range and lagged features for each stock and day with enough history."""
    daily_bars = bars.groupBy("stock_code", "trade_date").agg(
        F.max("high").alias("high"), F.min("low").alias("low")
    )
    stock_window = Window.partitionBy("stock_code").orderBy("trade_date")
    return (
        daily_bars.select("stock_code", "trade_date", log_range().alias("actual"))
        .withColumn("last_range", F.lag("actual").over(stock_window))
        .withColumn(
            "mean_range",
            F.avg("actual").over(stock_window.rowsBetween(-RANGE_DAYS, -1)),
        )
        .withColumn("_day", F.row_number().over(stock_window))
        .filter(F.col("_day") > RANGE_DAYS)
        .drop("_day")
    )


def score_ranges(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Apply a fitted or loaded range model to the output of ``build_range_examples``."""
    scored = model.transform(examples)
    return scored.select(
        "stock_code", "trade_date", "actual", F.col("prediction").alias("predicted")
    )


def forecast_ranges(bars: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Regress daily range on the prior day's range and the prior week's mean. Return no rows without training data."""
    train_df, test_df = _train_test_split(stage(build_range_examples(bars)), cutoff)
    if train_df.isEmpty():
        return test_df.limit(0).select(
            "stock_code", "trade_date", "actual", F.col("actual").alias("predicted")
        )
    model = _fit_and_save(
        LinearRegression(labelCol="actual", solver="normal"),
        RANGE_FEATURES,
        train_df,
        model_path,
    )
    return score_ranges(model, test_df)


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Return the ``went_up`` label and lagged returns for each bar with a non-zero return and enough history."""

    def build_lagged_returns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(log_return(), lag).over(window)
            for lag, name in enumerate(DIRECTION_FEATURES, 1)
        }

    lookback = len(DIRECTION_FEATURES)
    return (
        with_lookback_columns(with_position(bars), lookback, build_lagged_returns)
        .filter((F.col("position") >= lookback) & (F.col("close") != F.col("open")))
        .withColumn("went_up", F.col("close") > F.col("open"))
        .select("stock_code", "bar_end", "trade_date", "went_up", *DIRECTION_FEATURES)
    )


def score_directions(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Apply a fitted or loaded direction model to the output of ``build_direction_examples``."""
    probability = vector_to_array(F.col("probability"))[1]
    probability = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(examples).select(
        "stock_code", "bar_end", "went_up", probability.alias("probability")
    )


def forecast_directions(bars: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict direction by logistic regression on lagged returns. Return no rows if the training data lacks a class."""
    train_df, test_df = _train_test_split(stage(build_direction_examples(bars)), cutoff)
    if train_df.select("went_up").distinct().count() < 2:
        return test_df.limit(0).select(
            "stock_code", "bar_end", "went_up", F.lit(0.5).alias("probability")
        )
    labelled_df = train_df.withColumn("label", F.col("went_up").cast("double"))
    model = _fit_and_save(
        LogisticRegression(family="binomial"),
        DIRECTION_FEATURES,
        labelled_df,
        model_path,
    )
    return score_directions(model, test_df)


def _train_test_split(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return examples.filter(F.col("trade_date") < cutoff), examples.filter(
        F.col("trade_date") >= cutoff
    )


def _fit_and_save(
    estimator: Estimator, feature_cols: list[str], train_df: DataFrame, model_path: str
) -> PipelineModel:
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
    ).fit(train_df)
    model.save(model_path)
    # Reload to drop the training summary, which references the session and would be serialised with every task.
    return PipelineModel.load(model_path)
