"""Fit per-group calibration parameters to a model's output.

Both fits materialize a narrow numeric table once and then make a fixed number of passes over it.
Each pass joins the current parameters to the rows and aggregates, so only partial sums are
shuffled and a skewed group costs no more than its share of the rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from moodwire.functions.numbers import total
from moodwire.functions.sentiment import (
    collapse_probabilities,
    unpack_star_values,
    star_columns,
)
from moodwire.operators.grouping import broadcast_if_small
from moodwire.operators.scoring import LOGITS_COLUMN, PROBABILITIES_COLUMN
from moodwire.schemas import STARS
from moodwire.session import materialize

MIN_TEMPERATURE, MAX_TEMPERATURE = 0.05, 20.0
MIN_TEXTS = 30
PRIOR_ITERATIONS = 10

# Four grid search passes of ten intervals each locate the temperature to within 0.06%.
_SEARCH_PASSES = 4
_SEARCH_CELLS = 10


def fit_temperatures(scored: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Fit the softmax temperature that minimizes log loss against `stars` for each language.

    This is temperature scaling (Guo et al., 2017). The loss is convex in the inverse temperature,
    so its slope changes sign once; each pass finds the grid interval in which that happens.
    """
    logits = col(LOGITS_COLUMN)
    shifted_logits = array(
        *(logit - array_max(logits) for logit in unpack_star_values(logits))
    )
    projected = scored.select("lang", shifted_logits.alias("gaps"), "stars")
    examples = materialize(projected, "rated-logits").select(
        struct("lang").alias("group"),
        "gaps",
        element_at("gaps", col("stars")).alias("own"),
    )
    n_groups = examples.select("group").distinct().count()

    def join_examples(parameters: DataFrame) -> DataFrame:
        return examples.join(broadcast_if_small(parameters, n_groups), "group")

    width = math.log(MAX_TEMPERATURE / MIN_TEMPERATURE)
    search_state = examples.withColumn("low", lit(math.log(MIN_TEMPERATURE)))
    for _ in range(_SEARCH_PASSES):
        width /= _SEARCH_CELLS
        search_state = join_examples(_narrow_search(search_state, width))

    fits = search_state.groupBy("group", exp("best").alias("best")).agg(
        count("*").alias("n_texts"),
        avg(_log_loss(lit(1.0))).alias("loss_before"),
        avg(_log_loss(exp("best"))).alias("loss_at_best"),
        bool_or(array_min("gaps") < 0).alias("matters"),
    )
    improves_loss = col("matters") & (col("loss_at_best") <= col("loss_before"))
    best_temperature = least(
        greatest("best", lit(MIN_TEMPERATURE)), lit(MAX_TEMPERATURE)
    )
    return fits.filter(col("n_texts") >= min_texts).select(
        "group.lang",
        "n_texts",
        when(improves_loss, best_temperature).otherwise(1.0).alias("temperature"),
        "loss_before",
        least("loss_at_best", "loss_before").alias("loss_after"),
    )


def estimate_priors(items: DataFrame, iterations: int = PRIOR_ITERATIONS) -> DataFrame:
    """Re-estimate each `month`'s class priors from its items' five probabilities.

    Uses the expectation-maximization method of Saerens et al. (2002), starting from uniform priors.
    """
    spark = items.sparkSession
    probabilities = materialize(
        items.select("month", *star_columns(col(PROBABILITIES_COLUMN), "p")), "priors"
    )
    prior_columns = [f"prior_{star}" for star in STARS]
    weighted = [
        col(f"p_{star}") * col(prior) for star, prior in zip(STARS, prior_columns)
    ]
    evidence = total(weighted)
    updated = [
        avg(value / evidence).alias(prior)
        for value, prior in zip(weighted, prior_columns)
    ]

    current = probabilities.withColumns(
        {prior: lit(1 / len(STARS)) for prior in prior_columns}
    )
    for _ in range(iterations - 1):
        # Four-digit years allow at most 120,000 months, so priors are safe to collect and broadcast.
        estimates = spark.createDataFrame(
            current.groupBy("month").agg(*updated).toArrow()
        )
        current = probabilities.join(broadcast(estimates), "month")
    final = current.groupBy("month").agg(count("*").alias("n_items"), *updated)
    return final.withColumns(collapse_probabilities(array(*prior_columns))).drop(
        *prior_columns
    )


def _narrow_search(search_state: DataFrame, width: float) -> DataFrame:
    """Search log temperatures from `low` in steps of `width` for the interval with minimum loss.

    Returns the interval's lower bound as `low` and the slope's interpolated zero as `best`.
    """
    step = explode(lit(list(range(_SEARCH_CELLS + 1)))).alias("step")
    grid = search_state.select("*", step).withColumn(
        "at", col("low") + col("step") * width
    )
    logits = unpack_star_values(col("gaps"))
    weights = _unnormalized_probabilities(exp("at"))
    # Positive where a higher temperature increases the loss.
    slope = col("own") - total(
        logit * weight for logit, weight in zip(logits, weights)
    ) / total(weights)
    slopes = grid.groupBy("group", "at").agg(avg(slope).alias("slope"))

    is_decreasing = col("slope") < 0
    intervals = slopes.groupBy("group").agg(
        coalesce(F.max(when(is_decreasing, col("at"))), F.min("at")).alias("low"),
        F.max(when(is_decreasing, col("slope"))).alias("left"),
        F.min(when(~is_decreasing, col("slope"))).alias("right"),
    )
    zero_crossing = coalesce(col("left") / (col("left") - col("right")), lit(0.0))
    best = least(col("low") + zero_crossing * width, lit(math.log(MAX_TEMPERATURE)))
    return intervals.select("group", "low", best.alias("best"))


def _unnormalized_probabilities(temperature: Column) -> list[Column]:
    return [exp(logit / temperature) for logit in unpack_star_values(col("gaps"))]


def _log_loss(temperature: Column) -> Column:
    return (
        log(total(_unnormalized_probabilities(temperature))) - col("own") / temperature
    )
