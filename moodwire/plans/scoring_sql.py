"""DuckDB reference SQL for the queries in `scoring`."""

from moodwire.plans.shared_sql import HOSTED_LABELS_CTE, parse_json_sql

_REPLIES_CTE = f"""
replies AS (
    SELECT *, CASE WHEN json_type(reply) = 'ARRAY'
            AND len(list_filter(json_type(reply, '$[*]'), lambda kind: kind <> 'VARCHAR')) = 0
        THEN json_extract_string(reply, '$[*]') END AS labels
    FROM (SELECT *, {parse_json_sql("body")} AS reply FROM label_replies)
)"""

HOSTED_PROBABILITIES = f"""
WITH {HOSTED_LABELS_CTE}
SELECT item_id, p[1] AS p_1, p[2] AS p_2, p[3] AS p_3, p[4] AS p_4, p[5] AS p_5,
    negative, neutral, positive, sentiments
FROM items
"""

LABEL_LISTS = f"""
WITH {HOSTED_LABELS_CTE}
SELECT file_id, count(*) AS n_items,
    '[' || string_agg(coalesce('"' || sentiments || '"', 'null'), ', ' ORDER BY row_no) || ']'
        AS body
FROM items GROUP BY file_id
"""

PROBABILITY_RECORDS = f"""
WITH {HOSTED_LABELS_CTE}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_no) - 1 AS record_no,
    negative, neutral, positive
FROM items
"""

REPLY_CARDINALITY = f"""
WITH {_REPLIES_CTE},
sizes AS (SELECT file_id, count(*) AS size FROM feed_items GROUP BY file_id)
SELECT file_id, reply_id, coalesce(size, 0) AS n_rows, len(labels) AS n_labels,
    CASE WHEN reply_id IS NULL THEN 'no_reply' WHEN size IS NULL THEN 'unknown_file'
        WHEN labels IS NULL THEN 'bad_reply' WHEN len(labels) <> size THEN 'mismatch'
        ELSE 'ok' END AS status
FROM replies FULL JOIN sizes USING (file_id)
"""

ITEMS_WITH_REPLY_LABELS = f"""
WITH {_REPLIES_CTE},
latest AS (
    SELECT * FROM replies
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY replied_at DESC, reply_id DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS place,
        count(*) OVER (PARTITION BY file_id) AS size
    FROM feed_items
)
SELECT item_id, file_id, url, public_post_comments, labels[place] AS sentiments, published_date
FROM numbered JOIN latest USING (file_id) WHERE len(labels) = size
"""
