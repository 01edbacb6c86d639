"""DuckDB reference SQL for the queries in `news`."""

from moodwire.plans.shared_sql import ARTICLES_CTE

ARTICLES_ON_SUBJECT = f"""
WITH {ARTICLES_CTE}
SELECT response_id, article_no, url, title, description
FROM articles
WHERE regexp_matches(
    translate(concat_ws(chr(10), title, description), 'ACDEINORSUV', 'acdeinorsuv'),
    '(covid|coronavirus) vaccine')
"""

ARTICLES_IN_PERIOD = f"""
WITH {ARTICLES_CTE}
SELECT response_id, article_no, url, published_at,
    strftime(published_at, '%Y-%m-%dT%H:%M:%S') AS published_iso
FROM articles
WHERE published_at BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-03-01'
"""

NEWEST_ARTICLES = f"""
WITH {ARTICLES_CTE},
newest AS (
    SELECT * FROM articles WHERE url <> '' AND published_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY published_at DESC, response_id DESC, article_no) = 1
)
SELECT row_number() OVER (ORDER BY published_at DESC, url)::INT AS place, url, published_at, title
FROM newest QUALIFY place <= 100
"""

ARTICLES_PER_POLL_WINDOW = f"""
WITH {ARTICLES_CTE},
assigned AS (
    SELECT url, TIMESTAMP '2024-01-15 09:20:00' AS first_poll,
        CASE WHEN published_at < first_poll THEN 0
            ELSE (epoch_us(published_at) - epoch_us(first_poll)) // 3600000000 + 1 END AS batch_no
    FROM articles WHERE published_at >= TIMESTAMP '2024-01-01'
)
SELECT batch_no,
    CASE batch_no WHEN 0 THEN TIMESTAMP '2024-01-01'
        ELSE first_poll + to_hours(batch_no - 1) END AS window_start,
    first_poll + to_hours(batch_no) AS window_end,
    count(*) AS n_articles, count(DISTINCT url) AS n_urls
FROM assigned GROUP BY batch_no, first_poll
"""

POLL_SUMMARIES = f"""
WITH {ARTICLES_CTE},
contents AS (
    SELECT response_id, count(*) AS n_articles, max(published_at) AS high_water_mark
    FROM articles GROUP BY response_id
)
SELECT response_id, poller_id, succeeded, coalesce(n_articles, 0) AS n_articles, high_water_mark,
    CASE WHEN succeeded THEN NULL
        WHEN json_type(page, '$.message') = 'VARCHAR' THEN page ->> 'message'
        ELSE 'Unknown error' END AS error_message
FROM polls LEFT JOIN contents USING (response_id)
"""

UNCOVERED_PERIODS = f"""
WITH {ARTICLES_CTE},
windows AS (
    SELECT poller_id, window_from, window_to, succeeded AND coalesce(
        try_cast(coalesce(page ->> 'totalResults', '0') AS DOUBLE)
            <= json_array_length(page, '$.articles'), false) AS complete
    FROM polls WHERE window_from < window_to
),
pieces AS (
    SELECT poller_id, border AS piece_start,
        lead(border) OVER (PARTITION BY poller_id ORDER BY border) AS piece_end
    FROM (SELECT DISTINCT poller_id, unnest([window_from, window_to]) AS border FROM windows)
),
lost AS (
    SELECT poller_id, piece_start, piece_end, piece_start IS DISTINCT FROM
        lag(piece_end) OVER (PARTITION BY poller_id ORDER BY piece_start) AS opens
    FROM pieces JOIN windows USING (poller_id)
    WHERE window_from <= piece_start AND piece_end <= window_to
    GROUP BY poller_id, piece_start, piece_end HAVING NOT bool_or(complete)
)
SELECT poller_id, timezone('UTC', min(piece_start)) AS gap_start,
    timezone('UTC', max(piece_end)) AS gap_end
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY poller_id ORDER BY piece_start) AS gap FROM lost)
GROUP BY poller_id, gap
"""
