"""DuckDB reference queries that define the expected final output of the queries in `streams`."""

from moodwire.plans.shared_sql import (
    ARRIVALS_CTE,
    ARTICLES_CTE,
    HOSTED_LABELS_CTE,
    POSTS_CTE,
    RAW_OBJECTS_CTE,
)

LANDED_OBJECTS = f"""
WITH {RAW_OBJECTS_CTE}
SELECT bucket, object_key, try(decode(payload)) AS body, octet_length(payload) AS size_bytes
FROM raw_objects WHERE body IS NOT NULL
"""

DAILY_LABEL_COUNTS = f"""
WITH {HOSTED_LABELS_CTE}
SELECT strftime("day", '%Y/%m/%d') AS published_date, sentiments, count(*) AS n_items
FROM items GROUP BY "day", sentiments
"""

POLLER_CURSORS = f"""
WITH {ARTICLES_CTE}
SELECT poller_id, count(DISTINCT response_id) AS n_polls,
    count(*) FILTER (NOT succeeded) AS n_failed, count(article_no) AS n_articles,
    timezone('UTC', max(window_to)) AS last_checked, max(published_at) AS high_water_mark
FROM polls LEFT JOIN articles USING (response_id) GROUP BY poller_id
"""

CURRENT_TOP_LISTS = f"""
WITH {POSTS_CTE}
SELECT subreddit_id, row_number() OVER (
        PARTITION BY subreddit_id ORDER BY score DESC NULLS LAST, id)::INT AS place,
    id, score, title
FROM current_posts QUALIFY place <= 300
"""

ARRIVAL_BURSTS = f"""
WITH {ARRIVALS_CTE},
marked AS (
    SELECT *, raised_at > lag(raised_at) OVER (PARTITION BY bucket ORDER BY raised_at)
        + INTERVAL 10 SECONDS AS opens
    FROM arrivals WHERE bucket IN (SELECT bucket FROM bucket_routes)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bucket ORDER BY raised_at) AS burst
    FROM marked
)
SELECT bucket, min(raised_at) AS first_at, max(raised_at) AS last_at, count(*) AS n_arrivals,
    count(DISTINCT object_key) AS n_objects
FROM numbered GROUP BY bucket, burst
"""

LANDING_DELAYS = f"""
WITH {ARRIVALS_CTE}, {RAW_OBJECTS_CTE}
SELECT DISTINCT object_key, notice_id, appended_at,
    epoch_us(raised_at) - epoch_us(appended_at) AS delay_micros
FROM raw_objects JOIN arrivals USING (bucket, object_key)
WHERE raised_at BETWEEN appended_at AND appended_at + INTERVAL 24 HOURS
"""
