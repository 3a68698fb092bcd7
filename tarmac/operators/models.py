"""Delay models on the raw history: regression, classification and a trend forecast.

Models are fitted with Spark MLlib, so training is distributed like any other
job: categorical features are indexed and one-hot encoded, and the linear
models are solved from aggregated sufficient statistics (the normal equation
for regression, L-BFGS over partition gradients for classification). The
forecast is a weighted least-squares trend per airport computed from five
grouped sums, so no series is ever collected in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import utc_hour, weekday_label

# Categorical features a delay model may use, derived from raw columns.
FEATURES = ("airline_name", "origin", "arrival_iata", "weekday", "hour")
KEY_COLUMNS = ("origin", "flight_date", "departure_scheduled", "arrival_airport")
MISSING = "<missing>"
# Pseudo-observations each category's effect is shrunk with (ridge strength).
PRIOR_ROWS = 20.0


def model_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a known delay and date, with their categorical features as text.

    A NULL feature value becomes its own category.
    """
    rows = raw.where(F.col("departure_delay").isNotNull() & F.col("flight_date").isNotNull())
    feats = {
        "airline_name": F.col("airline_name"),
        "origin": F.col("origin"),
        "arrival_iata": F.col("arrival_iata"),
        "weekday": weekday_label("flight_date"),
        "hour": utc_hour("departure_scheduled").cast("string"),
    }
    return rows.select(
        *KEY_COLUMNS,
        "departure_delay",
        *[F.coalesce(c, F.lit(MISSING)).alias(f"f_{n}") for n, c in feats.items()],
    )


def holdout_start(rows: DataFrame, days: int = 7) -> dt.date:
    """The first of the last ``days`` distinct flight dates (one small value to the driver)."""
    last = rows.select("flight_date").distinct().orderBy(F.col("flight_date").desc()).limit(days)
    return last.agg(F.min("flight_date")).collect()[0][0]


def _encoder() -> list:
    stages = []
    for n in FEATURES:
        stages.append(StringIndexer(inputCol=f"f_{n}", outputCol=f"i_{n}", handleInvalid="keep"))
    stages.append(
        OneHotEncoder(
            inputCols=[f"i_{n}" for n in FEATURES], outputCols=[f"v_{n}" for n in FEATURES], handleInvalid="keep"
        )
    )
    stages.append(VectorAssembler(inputCols=[f"v_{n}" for n in FEATURES], outputCol="features"))
    return stages


def split(raw: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Training rows (dates before the last ``days`` distinct dates) and held-out rows."""
    rows = model_rows(raw)
    start = holdout_start(rows, days)
    if start is None:
        return rows.limit(0), rows.limit(0)
    return rows.where(F.col("flight_date") < F.lit(start)), rows.where(F.col("flight_date") >= F.lit(start))


def _penalty(train: DataFrame, prior_rows: float) -> float:
    """Ridge penalty that shrinks a category seen c times by c / (c + prior_rows).

    Features are one-hot and left unstandardized, so the same penalty applies
    to every category and rare ones are pulled hardest toward the mean.
    """
    n = train.count()
    return prior_rows / max(n, 1)


def scored_regression(raw: DataFrame, days: int = 7, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Held-out rows with their true delay and the ridge regression's prediction."""
    train, test = split(raw, days)
    ridge = LinearRegression(
        featuresCol="features", labelCol="departure_delay", solver="normal",
        regParam=_penalty(train, prior_rows), standardization=False,
    )
    model = Pipeline(stages=_encoder() + [ridge]).fit(train)
    return model.transform(test).select(
        *KEY_COLUMNS, "departure_delay", F.col("prediction").alias("predicted_delay")
    )


def predict_delay(raw: DataFrame, days: int = 7, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Ridge regression of departure delay on the categorical features, scored on held-out days."""
    return scored_regression(raw, days, prior_rows).select(*KEY_COLUMNS, "predicted_delay")


def regression_quality(raw: DataFrame, days: int = 7, prior_rows: float = PRIOR_ROWS) -> dict[str, float]:
    """Held-out mean squared error of the model and of predicting the training mean."""
    train, _ = split(raw, days)
    mean = F.lit(train.agg(F.avg("departure_delay")).collect()[0][0])
    scored = scored_regression(raw, days, prior_rows)
    row = scored.agg(
        F.avg((F.col("predicted_delay") - F.col("departure_delay")) ** 2).alias("model"),
        F.avg((mean - F.col("departure_delay")) ** 2).alias("baseline"),
    ).collect()[0]
    return {"model": row["model"], "baseline": row["baseline"]}


def scored_classification(raw: DataFrame, days: int = 7, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Held-out rows with their label (delay > 0) and the logistic model's probability."""
    train, test = split(raw, days)
    label = (F.col("departure_delay") > 0).cast("double").alias("label")
    logistic = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=50,
        regParam=_penalty(train, prior_rows) / 4, standardization=False,
    )
    model = Pipeline(stages=_encoder() + [logistic]).fit(train.select("*", label))
    return model.transform(test.select("*", label)).select(
        *KEY_COLUMNS, "label", vector_to_array("probability")[1].alias("p_delayed")
    )


def classify_delayed(raw: DataFrame, days: int = 7, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Logistic model of the chance that a departure is delayed (delay > 0), scored on held-out days."""
    return scored_classification(raw, days, prior_rows).select(*KEY_COLUMNS, "p_delayed")


def classification_auc(raw: DataFrame, days: int = 7, prior_rows: float = PRIOR_ROWS) -> float:
    """Area under the ROC curve of the held-out probabilities."""
    scored = scored_classification(raw, days, prior_rows)
    return BinaryClassificationEvaluator(rawPredictionCol="p_delayed", labelCol="label").evaluate(scored)


EPOCH = dt.date(1970, 1, 1)


def _daily_means(mart: DataFrame, by: str, origin: dt.date = EPOCH) -> DataFrame:
    """Per group and date: flights ``n``, mean delay ``y`` and ``x``, days since ``origin``."""
    return (
        mart.where(F.col("flight_date").isNotNull())
        .groupBy(by, "flight_date")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("departure_delay").alias("y"))
        .withColumn("x", F.datediff("flight_date", F.lit(origin)).cast("double"))
    )


def _line_sums(daily: DataFrame, by: str) -> DataFrame:
    """Per group, the weighted sums a least-squares line needs, plus slope and means."""
    sums = daily.groupBy(by).agg(
        F.sum("n").alias("sw"),
        F.sum(F.col("n") * F.col("x")).alias("swx"),
        F.sum(F.col("n") * F.col("y")).alias("swy"),
        F.sum(F.col("n") * F.col("x") * F.col("x")).alias("swxx"),
        F.sum(F.col("n") * F.col("x") * F.col("y")).alias("swxy"),
        F.max("flight_date").alias("last_date"),
        F.count(F.lit(1)).alias("history_days"),
    )
    denom = F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx")
    slope = F.when(denom > 0, (F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy")) / denom).otherwise(0.0)
    return sums.select(
        "*",
        slope.alias("slope"),
        (F.col("swx") / F.col("sw")).alias("mean_x"),
        (F.col("swy") / F.col("sw")).alias("mean_y"),
    )


def trend_forecast(mart: DataFrame, horizon: int = 7, by: str = "departure_airport") -> DataFrame:
    """Forecast each group's mean delay over the ``horizon`` days after its last date.

    A straight line is fitted to the daily mean delays by least squares,
    weighted by each day's flights, with days counted from the group's last
    date (small numbers, so the sums keep their precision). With only one day
    of history the forecast is that day's mean.
    """
    daily = _daily_means(mart, by)
    daily = daily.withColumn("x", F.col("x") - F.max("x").over(Window.partitionBy(by)))
    line = _line_sums(daily, by)
    future_x = F.lit((horizon + 1) / 2.0)
    return line.select(
        by,
        F.date_add("last_date", 1).alias("forecast_start"),
        F.date_add("last_date", horizon).alias("forecast_end"),
        (F.col("mean_y") + F.col("slope") * (future_x - F.col("mean_x"))).alias("forecast_avg_delay"),
        F.col("slope").alias("trend_per_day"),
        "history_days",
    )


def trend_backtest(mart: DataFrame, days: int = 7, by: str = "departure_airport") -> DataFrame:
    """Score the trend forecast on the last ``days`` distinct flight dates, held out.

    Each group's line is fitted on its days before the held-out window and
    averaged over the window's calendar span (the line's value at the span's
    midpoint). It
    is compared with the window's actual mean delay and with the no-trend
    forecast, the training mean. One row per group with rows on both sides.
    """
    last = mart.select("flight_date").distinct().orderBy(F.col("flight_date").desc()).limit(days)
    start, end = last.agg(F.min("flight_date"), F.max("flight_date")).collect()[0]
    if start is None:
        start = end = EPOCH
    daily = _daily_means(mart, by, origin=start)
    line = _line_sums(daily.where(F.col("flight_date") < F.lit(start)), by)
    mid_x = F.lit((end - start).days / 2.0)
    forecast = line.select(
        by,
        (F.col("mean_y") + F.col("slope") * (mid_x - F.col("mean_x"))).alias("forecast_avg_delay"),
        F.col("mean_y").alias("baseline_avg_delay"),
        "history_days",
    )
    actual = (
        daily.where(F.col("flight_date") >= F.lit(start))
        .groupBy(by)
        .agg((F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("actual_avg_delay"), F.sum("n").alias("actual_flights"))
    )
    return forecast.join(actual, by).select(
        by,
        F.lit(start).alias("holdout_start"),
        F.lit(end).alias("holdout_end"),
        "history_days",
        "actual_flights",
        "actual_avg_delay",
        "forecast_avg_delay",
        "baseline_avg_delay",
        F.abs(F.col("forecast_avg_delay") - F.col("actual_avg_delay")).alias("forecast_abs_error"),
        F.abs(F.col("baseline_avg_delay") - F.col("actual_avg_delay")).alias("baseline_abs_error"),
    )
