"""Token distribution drift between a model's inference data and its training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    log2,
    max_by,
    size,
    struct,
    when,
)

from moodwire.models.wordpiece import Vocabulary
from moodwire.operators.grouping import share_of_group_total


def compute_token_drift(
    texts: DataFrame, baseline: DataFrame, vocabulary: Vocabulary, per: str
) -> DataFrame:
    """Compare the token distribution of each group's `text` with the baseline distribution.

    `divergence` is the Jensen-Shannon divergence in bits, `unseen_share` is the share of tokens
    missing from the baseline, and `rising_id` is the token whose share increased most. Tokens are
    counted before the shuffle, so downstream steps process one row per group and token ID.
    """

    def compute_token_shares(df: DataFrame, *group_columns: str) -> DataFrame:
        token_id = explode(vocabulary.piece_ids(col("text"))).alias("token_id")
        counts = (
            df.select(*group_columns, token_id)
            .groupBy(*group_columns, "token_id")
            .count()
        )
        return counts.withColumn("share", share_of_group_total("count", group_columns))

    baseline_shares = compute_token_shares(baseline).select(
        "token_id", col("share").alias("usual")
    )
    # Safe to broadcast: the vocabulary size is validated on load.
    joined = compute_token_shares(texts, per).join(
        broadcast(baseline_shares), "token_id", "left"
    )
    share = col("share")
    baseline_share = coalesce("usual", lit(0.0))

    def kl_to_mixture(p: Column) -> Column:
        return coalesce(F.sum(p * log2(2 * p / (share + baseline_share))), lit(0.0))

    # Each baseline token missing from the group contributes its baseline share.
    divergence = (
        kl_to_mixture(share) + kl_to_mixture(col("usual")) + 1 - F.sum(baseline_share)
    ) / 2
    share_increase_key = struct(F.round(share - baseline_share, 9), -col("token_id"))
    metrics = joined.groupBy(per).agg(
        F.sum("count").alias("n_tokens"),
        least(greatest(divergence, lit(0.0)), lit(1.0)).alias("divergence"),
        F.sum(when(col("usual").isNull(), share).otherwise(0.0)).alias("unseen_share"),
        max_by("token_id", share_increase_key).alias("rising_id"),
    )
    has_baseline = not baseline.filter(
        size(vocabulary.piece_ids(col("text"))) > 0
    ).isEmpty()
    return metrics.filter(lit(has_baseline))
