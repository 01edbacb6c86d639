"""Conversion of five star rating logits to three sentiment probabilities and a label."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_position, exp, get, size, when

from moodwire.functions.numbers import is_finite, total
from moodwire.schemas import NEGATIVE, NEUTRAL, POSITIVE, STARS


def unpack_star_values(values: Column) -> list[Column]:
    """Unpack an array into five double columns so that arithmetic on them can use codegen."""
    return [get(values, star - 1).cast("double") for star in STARS]


def star_columns(values: Column, prefix: str) -> list[Column]:
    """Unpack a five-element array into the columns `prefix_1` to `prefix_5`."""
    return [
        value.alias(f"{prefix}_{star}")
        for star, value in zip(STARS, unpack_star_values(values))
    ]


def is_valid_logits(logits: Column) -> Column:
    """Return true for exactly five finite numbers, and false or NULL otherwise."""
    return (size(logits) == len(STARS)) & is_finite(total(unpack_star_values(logits)))


def max_logit(logits: Column) -> Column:
    """Return the maximum logit, or NULL if the logits are invalid."""
    return when(is_valid_logits(logits), array_max(logits))


def softmax(logits: Column, peak: Column | None = None) -> Column:
    """Compute five double-precision probabilities, or five NULLs if the logits are invalid.

    Pass a precomputed `max_logit` column as `peak` to keep the query plan small.
    """
    peak = max_logit(logits) if peak is None else peak
    exp_logits = [exp(logit - peak) for logit in unpack_star_values(logits)]
    exp_sum = total(exp_logits)
    return array(*(value / exp_sum for value in exp_logits))


def collapse_probabilities(probabilities: Column) -> dict[str, Column]:
    """Sum stars 1 and 2 into `negative` and stars 4 and 5 into `positive`; star 3 is `neutral`."""
    p1, p2, p3, p4, p5 = unpack_star_values(probabilities)
    return {"negative": p1 + p2, "neutral": p3, "positive": p4 + p5}


def sentiment_label(negative: Column, neutral: Column, positive: Column) -> Column:
    """Return the most probable label, breaking ties in argument order; NULL for NULL or NaN input.

    Probabilities are summed per class first, so the result can differ from the top star's label.
    """
    label = (
        when((negative >= neutral) & (negative >= positive), NEGATIVE)
        .when(neutral >= positive, NEUTRAL)
        .otherwise(POSITIVE)
    )
    return when(is_finite(negative + neutral + positive), label)


def star_label(stars: Column) -> Column:
    """Map a star rating to its sentiment label; NULL outside 1 to 5."""
    return (
        when(stars.isin(1, 2), NEGATIVE)
        .when(stars == 3, NEUTRAL)
        .when(stars.isin(4, 5), POSITIVE)
    )


def top_star(values: Column) -> Column:
    """Return the rating (1 to 5) with the highest logit or probability, using the lowest on ties."""
    return array_position(values, array_max(values)).cast("int")
