"""CTEs and SQL helpers shared by the DuckDB reference queries."""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses the ISO 8601 string `expr` as a UTC timestamp (NULL if invalid)."""
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    )
    return rf"""CASE
        WHEN NOT regexp_full_match({expr}, '{pattern}') OR {expr} LIKE '0000%' THEN NULL
        WHEN regexp_matches({expr}, '[+-]\d\d:\d\d$')
            THEN timezone('UTC', try_cast({expr} AS TIMESTAMPTZ))
        ELSE try_cast(rtrim({expr}, 'Z') AS TIMESTAMP) END"""


def parse_json_sql(expr: str) -> str:
    """Return SQL that parses `expr` as JSON (NULL if invalid)."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


ARTICLES_CTE = f"""
polls AS (
    SELECT *, coalesce(status_code = 200 AND json_type(page, '$.articles') = 'ARRAY', false)
        AS succeeded
    FROM (SELECT *, {parse_json_sql("body")} AS page FROM news_responses)
),
list_entries AS (
    SELECT response_id, unnest(list) AS entry, generate_subscripts(list, 1) - 1 AS article_no
    FROM (SELECT *, json_extract(page, '$.articles[*]') AS list FROM polls WHERE succeeded)
),
articles AS (
    SELECT *, {parse_timestamp_sql("time_text")} AS published_at
    FROM (
        SELECT response_id, article_no::INT AS article_no, entry ->> 'title' AS title,
            entry ->> 'description' AS description, entry ->> 'url' AS url,
            entry ->> 'publishedAt' AS time_text
        FROM list_entries WHERE json_type(entry) = 'OBJECT')
)"""

ARRIVALS_CTE = f"""
notice_lists AS (
    SELECT notice_id, timezone('UTC', raised_at) AS raised_at,
        json_extract({parse_json_sql("body")}, '$.Records[*]') AS list
    FROM (SELECT DISTINCT * FROM arrival_notices)
),
arrivals AS (
    SELECT notice_id, record_no::INT AS record_no, raised_at,
        entry ->> '$.s3.bucket.name' AS bucket, entry ->> '$.s3.object.key' AS object_key
    FROM (
        SELECT *, unnest(list) AS entry, generate_subscripts(list, 1) - 1 AS record_no
        FROM notice_lists)
    WHERE bucket IS NOT NULL AND object_key IS NOT NULL
)"""

RAW_OBJECTS_CTE = """
raw_objects AS (
    SELECT CASE topic WHEN 'news_topic' THEN 'news-raw' ELSE 'posts-raw' END AS bucket,
        topic || '-' || partition_no || '-' || offset_no || '.csv' AS object_key,
        timezone('UTC', appended_at) AS appended_at, payload
    FROM (SELECT DISTINCT * FROM topic_messages WHERE topic IN ('news_topic', 'forum_topic'))
)"""

POSTS_CTE = r"""
fetches AS (
    SELECT *, coalesce(author, 'None') AS author_name, num_comments AS number_of_comments,
        CASE WHEN created_utc >= -62135596800 AND created_utc < 253402300800
            THEN make_timestamp(floor(created_utc)::BIGINT * 1000000) END AS "time"
    FROM forum_posts
),
current_posts AS (
    SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
),
run_posts AS (
    SELECT * FROM fetches
    WHERE regexp_full_match(run_date, '\d{8}') AND run_date >= '0001'
        AND try_strptime(run_date, '%Y%m%d') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY fetched_at DESC) = 1
),
top_lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_date, subreddit_id ORDER BY score DESC NULLS LAST, id) AS place
    FROM run_posts QUALIFY place <= 300
)"""

HOSTED_LABELS_CTE = r"""
checked_logits AS (
    SELECT *, CASE WHEN len(hosted_logits) = 5
            AND len(list_filter(hosted_logits, lambda x: isfinite(x))) = 5
        THEN hosted_logits::DOUBLE[] END AS logits
    FROM feed_items
),
star_probabilities AS (
    SELECT *, list_transform(odds, lambda x: x / list_sum(odds)) AS p
    FROM (
        SELECT *, list_transform(logits, lambda x: exp(x - list_max(logits))) AS odds
        FROM checked_logits)
),
items AS (
    SELECT *, greatest(negative, neutral, positive) AS confidence,
        CASE confidence WHEN negative THEN 'Negative' WHEN neutral THEN 'Neutral'
            WHEN positive THEN 'Positive' END AS sentiments,
        CASE WHEN regexp_full_match(published_date, '\d{4}/\d\d/\d\d') AND published_date >= '0001'
            THEN try_strptime(published_date, '%Y/%m/%d')::DATE END AS "day",
        strftime("day", '%Y/%m') AS "month"
    FROM (
        SELECT *, p[1] + p[2] AS negative, p[3] AS neutral, p[4] + p[5] AS positive
        FROM star_probabilities)
),
labelled AS (SELECT * FROM items WHERE sentiments IS NOT NULL),
dated AS (SELECT * FROM labelled WHERE "day" IS NOT NULL)"""

LABEL_COUNT_AGGREGATES = """count(*) FILTER (sentiments = 'Negative') AS n_negative,
    count(*) FILTER (sentiments = 'Neutral') AS n_neutral,
    count(*) FILTER (sentiments = 'Positive') AS n_positive"""
