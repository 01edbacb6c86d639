"""DuckDB reference SQL for the queries in `quality`."""

from moodwire.plans.shared_sql import HOSTED_LABELS_CTE

TOP_STAR_AGAINST_LABEL = f"""
WITH {HOSTED_LABELS_CTE}
SELECT list_position(logits, list_max(logits)) AS top_star, sentiments, count(*) AS n_items,
    count(*) / sum(count(*)) OVER () AS "share",
    ['Negative', 'Negative', 'Neutral', 'Positive', 'Positive'][top_star] = sentiments AS agrees
FROM labelled GROUP BY top_star, sentiments
"""

MONTHLY_PRIORS = f"""
WITH RECURSIVE {HOSTED_LABELS_CTE},
estimates ("month", iteration, n_items, priors) AS (
    SELECT "month", 0, count(*), [0.2, 0.2, 0.2, 0.2, 0.2]::DOUBLE[] FROM dated GROUP BY "month"
    UNION ALL
    SELECT "month", iteration + 1, n_items,
        [avg(w[1] / total), avg(w[2] / total), avg(w[3] / total),
            avg(w[4] / total), avg(w[5] / total)]
    FROM (
        SELECT "month", iteration, n_items, list_transform(p, lambda x, i: x * priors[i]) AS w,
            list_dot_product(p, priors) AS total
        FROM estimates JOIN dated USING ("month") WHERE iteration < 10)
    GROUP BY "month", iteration, n_items
)
SELECT "month", n_items, priors[1] + priors[2] AS negative, priors[3] AS neutral,
    priors[4] + priors[5] AS positive
FROM estimates WHERE iteration = 10
"""
