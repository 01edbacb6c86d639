"""DuckDB reference SQL for the queries in `dashboard`."""

from moodwire.plans.shared_sql import (
    HOSTED_LABELS_CTE,
    LABEL_COUNT_AGGREGATES,
    parse_json_sql,
)

_DAILY_COUNTS_CTE = """
days AS (
    SELECT "day", count(*) AS n_items, count(*) FILTER (sentiments = 'Negative') AS negatives,
        count(*) FILTER (sentiments = 'Positive') - negatives AS balance
    FROM dated GROUP BY "day"
)"""

LABEL_DISTRIBUTION = f"""
WITH {HOSTED_LABELS_CTE}
SELECT sentiments, count(*) AS n_items,
    CASE WHEN sentiments IS NOT NULL THEN count(*) / (SELECT count(*) FROM labelled) END AS "share"
FROM items GROUP BY sentiments
"""

LABELS_BY_DAY = f"""
WITH {HOSTED_LABELS_CTE}
SELECT strftime("day", '%Y/%m/%d') AS published_date, sentiments, count(*) AS n_items,
    count(*) / sum(count(*)) OVER (PARTITION BY "day") AS day_share
FROM items GROUP BY "day", sentiments
"""

LABELS_BY_HOST = rf"""
WITH {HOSTED_LABELS_CTE},
hosted AS (
    SELECT sentiments, regexp_extract(lower(url), '^https?://([^/?#:]*)', 1) AS name FROM labelled
)
SELECT nullif(regexp_replace(name, '^www\.', ''), '') AS host, {LABEL_COUNT_AGGREGATES},
    (n_positive - n_negative) / count(*) AS net_sentiment
FROM hosted GROUP BY host
"""

CALENDAR_ROLLUP = f"""
WITH {HOSTED_LABELS_CTE},
periods AS (
    SELECT sentiments, url, unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([published_date, "month", published_date[:4], 'all']) AS period
    FROM dated
)
SELECT grain, period, {LABEL_COUNT_AGGREGATES}, count(DISTINCT url) AS n_urls
FROM periods GROUP BY grain, period
"""

ROLLING_NET_SENTIMENT = f"""
WITH {HOSTED_LABELS_CTE}, {_DAILY_COUNTS_CTE}
SELECT "day", n_items, balance / n_items AS net_day,
    (sum(n_items) OVER seven)::BIGINT AS n_items_7d,
    sum(balance) OVER seven / sum(n_items) OVER seven AS net_7d,
    sum(balance) OVER so_far / sum(n_items) OVER so_far AS net_to_date
FROM days
WINDOW so_far AS (ORDER BY "day"),
    seven AS (ORDER BY "day" RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

NEGATIVE_SPIKES = f"""
WITH {HOSTED_LABELS_CTE}, {_DAILY_COUNTS_CTE},
shares AS (
    SELECT "day", n_items, negatives / n_items AS negative_share,
        sum(negatives) OVER earlier / sum(n_items) OVER earlier AS baseline_share
    FROM days
    WINDOW earlier AS (
        ORDER BY "day" RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, CASE WHEN baseline_share > 0 AND baseline_share < 1
        THEN (negative_share - baseline_share)
            / sqrt(baseline_share * (1 - baseline_share) / n_items)
    END AS z_score,
    coalesce(round(z_score, 6) >= 3, false) AS is_spike
FROM shares
"""

MOST_POLAR_ITEMS = f"""
WITH {HOSTED_LABELS_CTE}
SELECT "month", sentiments, row_number() OVER (
        PARTITION BY "month", sentiments ORDER BY round(confidence, 9) DESC, item_id)::INT AS place,
    item_id, confidence, url, public_post_comments
FROM dated WHERE sentiments <> 'Neutral' QUALIFY place <= 10
"""

DISTINCTIVE_WORDS = rf"""
WITH {HOSTED_LABELS_CTE},
uses AS (
    SELECT DISTINCT item_id, sentiments,
        unnest(regexp_extract_all(lower(public_post_comments), '\pL{{4,}}')) AS word
    FROM labelled
),
sizes AS (
    SELECT sentiments, count(*) AS size, sum(count(*)) OVER () - count(*) AS other_size
    FROM labelled GROUP BY sentiments
),
counts AS (
    SELECT sentiments, word, count(*) AS n_items,
        sum(count(*)) OVER (PARTITION BY word) - count(*) AS n_others
    FROM uses GROUP BY sentiments, word
),
gaps AS (
    SELECT *, n_items / size - n_others / greatest(other_size, 1) AS share_gap
    FROM counts JOIN sizes USING (sentiments)
)
SELECT sentiments, row_number() OVER (
        PARTITION BY sentiments ORDER BY round(share_gap, 9) DESC, word)::INT AS place,
    word, n_items, share_gap
FROM gaps QUALIFY place <= 25
"""

SHARES_WITH_AND_WITHOUT_DUPLICATES = f"""
WITH {HOSTED_LABELS_CTE},
marked AS (
    SELECT sentiments, item_id = min(item_id) OVER (
        PARTITION BY url, public_post_comments, published_date) AS is_original
    FROM labelled
),
counts AS (
    SELECT sentiments, count(*) AS n_items, count(*) FILTER (is_original) AS n_originals
    FROM marked GROUP BY sentiments
)
SELECT *, n_items / sum(n_items) OVER () AS share_all,
    n_originals / sum(n_originals) OVER () AS share_originals
FROM counts
"""

RESOLVED_MANIFEST_URIS = rf"""
WITH places AS (
    SELECT manifest_id, generate_subscripts(list, 1) - 1 AS location_no, unnest(list) AS place
    FROM (
        SELECT *, json_extract({parse_json_sql("body")}, '$.fileLocations[*]') AS list
        FROM dataset_manifests)
),
entries AS (
    SELECT *, generate_subscripts(list, 1) - 1 AS uri_no, unnest(list) AS entry
    FROM (SELECT *, json_extract(place, '$.URIs[*]') AS list FROM places)
),
addresses AS (
    SELECT manifest_id, location_no::INT AS location_no, uri_no::INT AS uri_no,
        split_part(rest, '/', 1) AS bucket,
        CASE WHEN contains(rest, '/') THEN rest[instr(rest, '/') + 1:] END AS object_key
    FROM (
        SELECT *, regexp_extract(entry ->> '$', '(?s)^\s*(?:s3://)?(.*?)\s*$', 1) AS rest
        FROM entries WHERE json_type(entry) = 'VARCHAR')
)
SELECT addresses.*, body IS NOT NULL AS "found", strlen(body) AS size_bytes
FROM addresses LEFT JOIN stored_files USING (bucket, object_key)
"""
