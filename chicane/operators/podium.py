"""Predict podium probability from grid position and previous results."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from chicane.operators.ranking import with_running_totals
from chicane.operators.skew import skew_join
from chicane.operators.staging import RACE, RESULT_KEY
from chicane.sources.files import checkpoint_rows, written

FEATURES = (
    "log_slot",
    "front_three",
    "pit_lane",
    "unknown_slot",
    "driver_form",
    "team_form",
)

# Smoothing prior for the form features: a podium rate and its weight, in race starts.
_PRIOR_PODIUM_RATE = 0.15
_PRIOR_STARTS = 10

# Used when the training data has fewer than two classes. Gives about 50% from third on the grid.
_FALLBACK_LOG_ODDS = "2.2 - 2 * log_slot"

# Grid slots imputed for a pit lane start and for a missing grid position, respectively.
_BACK_OF_GRID_SLOT = 20
_MIDFIELD_SLOT = 10


def _form(podiums: str, starts: str) -> str:
    """Build SQL for the log-odds of the smoothed podium rate."""
    prior_hits = _PRIOR_STARTS * _PRIOR_PODIUM_RATE
    prior_misses = _PRIOR_STARTS * (1 - _PRIOR_PODIUM_RATE)
    return f"ln((({podiums}) + {prior_hits}D) / (({starts}) - ({podiums}) + {prior_misses}D))"


def podium_features(results: DataFrame) -> DataFrame:
    """Build each result's label and features, using only pre-race data for the features."""
    labelled = written(
        results.selectExpr("*", "IF(finish_position <= 3, 1, 0) AS podium")
    )
    team_results = labelled.groupBy("constructor_id", *RACE).agg(
        expr("sum(podium) AS podium"), expr("count(*) AS cars")
    )
    team_totals = with_running_totals(
        team_results, ["constructor_id"], RACE, podiums="podium", starts="cars"
    )
    team_form = team_totals.selectExpr(
        "constructor_id",
        *RACE,
        f"{_form('podiums - podium', 'starts - cars')} AS team_form",
    )
    driver_totals = with_running_totals(
        labelled, ["driver_id"], RACE, podiums="podium", starts="1"
    )
    slot_sql = f"IF(grid_position < 1, {_BACK_OF_GRID_SLOT}, coalesce(grid_position, {_MIDFIELD_SLOT}))"
    return skew_join(
        driver_totals, team_form, ["constructor_id", *RACE], ["driver_id"]
    ).selectExpr(
        *RESULT_KEY,
        "podium",
        f"ln({slot_sql}) AS log_slot",
        f"double({slot_sql} <= 3) AS front_three",
        "double(coalesce(grid_position < 1, false)) AS pit_lane",
        "double(grid_position IS NULL) AS unknown_slot",
        f"{_form('podiums - podium', 'starts - 1')} AS driver_form",
        "team_form",
    )


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit a ridge logistic regression and return its log-odds as a column expression.

    Form features are rounded to one decimal place and identical rows are collapsed into one
    weighted row, so the cost of the optimiser's many passes does not grow with the history.
    """
    binned_features = [
        f"rint(10 * {f}) / 10 AS {f}" if f.endswith("_form") else f for f in FEATURES
    ]
    weighted_df = checkpoint_rows(
        training_df.groupBy("podium", *map(expr, binned_features)).count()
    )
    if weighted_df.select("podium").distinct().count() < 2:
        return expr(_FALLBACK_LOG_ODDS)
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(weighted_df)
    regression = LogisticRegression(
        labelCol="podium", weightCol="count", regParam=1e-3, tol=1e-4
    )
    model = regression.fit(assembled_df)
    terms = [
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))


def podium_probability(
    results: DataFrame, first_scored_season: int = 2010
) -> DataFrame:
    """Train on the seasons before ``first_scored_season``, and score every entry from then on."""
    features = written(podium_features(results))
    log_odds = _fit_log_odds(features.filter(f"season_year < {first_scored_season}"))
    probability = 1 / (1 + exp(-log_odds))
    return features.filter(f"season_year >= {first_scored_season}").select(
        *RESULT_KEY, expr("podium = 1 AS is_podium"), probability.alias("probability")
    )
