"""Models trained on historical flights to predict late departures and delay in minutes."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit

from rampwise.analysis.operations import is_late
from rampwise.operators.ranking import exact_quantiles, percent_ranks_by_lookup
from rampwise.operators.regression import huber_regression
from rampwise.schema import DAY, DEPARTURE_DELAY, GROUND_TIME, MINIMUM_TURN, ROW_ID
from rampwise.session import run_concurrently
from rampwise.sources.scratch import materialize
from rampwise.sources.store import Store

LATENESS_MODEL = "lateness_model"
LATENESS_PREDICTIONS = "lateness_predictions"
LATENESS_QUALITY = "lateness_quality"
DELAY_MODEL = "delay_model.json"
DELAY_FORECAST = "delay_forecast"
DELAY_QUALITY = "delay_quality"

# Larger residuals are penalized linearly, keeping forecasts near the median of the skewed delays.
HUBER_THRESHOLD_MINUTES = 5.0

_TURN_KNOWN = f"{GROUND_TIME} > 0 AND {MINIMUM_TURN} > 0"


def _turn_tightness_sql(upper_slack: int, lower_slack: int) -> str:
    """Build a SQL ramp from 0 at `upper_slack` to 1 at `lower_slack`; delay is nonlinear in slack."""
    fraction = f"({upper_slack} - slack_minutes) / {upper_slack - lower_slack}"
    return f"IF({_TURN_KNOWN}, least(1.0D, greatest(0.0D, {fraction})), 0.0D)"


# All model inputs. To avoid target leakage, none uses actual flight times or actual ground time.
PREDICTORS = {
    "short_turn": _turn_tightness_sql(45, 15),
    "tight_turn": _turn_tightness_sql(15, 0),
    "impossible_turn": _turn_tightness_sql(0, -30),
    "unknown_turn": f"IF({_TURN_KNOWN}, 0.0D, 1.0D)",
    "transfer_share": "transfer_bag_ratio",
    "special_needs_share": "special_needs_ratio",
    "load": "pax_load_factor",
    "transfer_volume": "ln(1 + transfer_bags)",
    "request_volume": "ln(1 + ssr_total)",
    "hour_sine": "coalesce(sin(sched_dep_hour * pi() / 12), 0.0D)",
    "hour_cosine": "coalesce(cos(sched_dep_hour * pi() / 12), 0.0D)",
}


@dataclass(frozen=True)
class DelayModel:
    """A linear model of delay in minutes, with the median training delay as its baseline."""

    baseline: float
    intercept: float
    coefs: dict[str, float]


def split_by_day(
    features: DataFrame, test_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Compute the predictors and split the flights chronologically into training and test sets.

    The latest `test_days` dates form the test set. Training rows with a null delay are dropped.
    """
    predictors = (expr(sql).alias(name) for name, sql in PREDICTORS.items())
    flights = materialize(
        features.filter(col(DAY).isNotNull()).select(
            ROW_ID, DAY, DEPARTURE_DELAY, is_late().alias("is_late"), *predictors
        )
    )
    latest_days = flights.select(DAY).distinct().orderBy(desc(DAY)).limit(test_days)
    first_test_day = lit(latest_days.agg(F.min(DAY).cast("string")).first()[0]).cast(
        "date"
    )
    train_df = flights.filter(col(DAY) < first_test_day)
    return train_df.dropna(subset=DEPARTURE_DELAY), flights.filter(
        col(DAY) >= first_test_day
    )


def fit_lateness(train_df: DataFrame) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=list(PREDICTORS), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01),
    ]
    labelled = train_df.withColumn("label", col("is_late").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def predict_lateness(model: PipelineModel | None, flights: DataFrame) -> DataFrame:
    """Return each flight's probability of departing late, or null if there is no model."""
    probability = (
        F.round(1 - vector_to_array("probability")[0], 6) if model else lit(None)
    )
    scored = model.transform(flights) if model else flights
    return scored.select(
        ROW_ID, DAY, "is_late", probability.cast("double").alias("late_probability")
    )


def run_lateness(features: DataFrame, store: Store) -> DataFrame:
    """Train, save and reload the classifier, then predict and evaluate on the latest week."""
    train_df, test_df = split_by_day(features)
    late_rate = train_df.agg(avg(col("is_late").cast("double"))).first()[0]
    with store.commit() as commit:
        model = None
        commit.withdraw(LATENESS_MODEL)
        if late_rate is not None:
            commit.write_with(LATENESS_MODEL, fit_lateness(train_df).save)
            model = PipelineModel.load(commit.paths(LATENESS_MODEL)[0])
        commit.write(LATENESS_PREDICTIONS, predict_lateness(model, test_df))
        metrics = evaluate_lateness(commit.read(LATENESS_PREDICTIONS), late_rate)
        commit.write(LATENESS_QUALITY, metrics)
    return store.read(LATENESS_PREDICTIONS)


def evaluate_lateness(
    predictions: DataFrame, train_late_rate: float | None
) -> DataFrame:
    """Compute ROC AUC by the rank-sum method, and the model and baseline Brier scores."""
    labelled = predictions.dropna(subset="is_late").withColumn(
        "late", col("is_late").cast("double")
    )
    ranked = percent_ranks_by_lookup(labelled, [], {"late_probability": "rank"})
    totals = ranked.agg(
        count("*").alias("known_outcomes"),
        F.sum("late").alias("late"),
        expr("avg(nullif(rank, 0)) FILTER (WHERE is_late) AS late_rank"),
        avg(F.pow(col("late_probability") - col("late"), 2)).alias("squared_error"),
        avg(F.pow(col("late") - lit(train_late_rate), 2)).alias(
            "baseline_squared_error"
        ),
    )
    auc_sql = (
        "try_divide(late_rank * known_outcomes - (late + 1) / 2, known_outcomes - late)"
    )
    return totals.withColumn("area_under_roc", expr(auc_sql)).drop("late", "late_rank")


def fit_delay(train_df: DataFrame) -> DelayModel | None:
    """Fit a Huber regression of delay on the predictors. Return None if `train_df` is empty."""
    if train_df.isEmpty():
        return None
    median, (intercept, *coefs) = run_concurrently(
        train_df.sparkSession,
        lambda: exact_quantiles(train_df, [], DEPARTURE_DELAY, {"median": 0.5})
        .first()
        .median,
        lambda: huber_regression(
            train_df, list(PREDICTORS), DEPARTURE_DELAY, HUBER_THRESHOLD_MINUTES
        ),
    )
    return DelayModel(median, intercept, dict(zip(PREDICTORS, coefs)))


def predict_delay(model: DelayModel | None, flights: DataFrame) -> DataFrame:
    """Return each flight's predicted and baseline delay. Both are null if there is no model."""
    baseline = forecast = lit(None).cast("double")
    if model:
        terms = (col(name) * coef for name, coef in model.coefs.items())
        baseline = lit(model.baseline)
        forecast = F.round(sum(terms, lit(model.intercept)), 2)
    output_columns = {"baseline_minutes": baseline, "predicted_minutes": forecast}
    return flights.withColumns(output_columns).select(
        ROW_ID, DAY, DEPARTURE_DELAY, *output_columns
    )


def run_forecast(features: DataFrame, store: Store) -> DataFrame:
    """Train, save and reload the delay model, then predict and evaluate on the latest week."""
    train_df, test_df = split_by_day(features)
    with store.commit() as commit:
        model = None
        commit.withdraw(DELAY_MODEL)
        if fitted := fit_delay(train_df):
            commit.write_text(DELAY_MODEL, json.dumps(asdict(fitted), indent=2))
            model = DelayModel(**json.loads(commit.read_text(DELAY_MODEL)))
        commit.write(DELAY_FORECAST, predict_delay(model, test_df))
        metrics = commit.read(DELAY_FORECAST).selectExpr(
            f"count({DEPARTURE_DELAY}) AS known_delays",
            f"avg(abs(predicted_minutes - {DEPARTURE_DELAY})) AS absolute_error",
            f"avg(abs(baseline_minutes - {DEPARTURE_DELAY})) AS baseline_absolute_error",
        )
        commit.write(DELAY_QUALITY, metrics)
    return store.read(DELAY_FORECAST)
