"""DuckDB reference SQL for the queries in `intake`."""

from moodwire.plans.shared_sql import ARRIVALS_CTE, RAW_OBJECTS_CTE

OFFSET_AUDIT = """
WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS deliveries,
        coalesce(max(octet_length(payload)), 0) AS bytes,
        coalesce(offset_no - 1 - lag(offset_no) OVER (
            PARTITION BY topic, partition_no ORDER BY offset_no), 0) AS gap
    FROM topic_messages GROUP BY topic, partition_no, offset_no
)
SELECT topic, partition_no, sum(deliveries)::BIGINT AS n_deliveries, count(*) AS n_messages,
    min(offset_no) AS first_offset, max(offset_no) + 1 AS resume_offset,
    count(*) FILTER (gap > 0) AS n_gaps, sum(gap)::BIGINT AS n_missing, max(gap) AS longest_gap,
    sum(bytes)::BIGINT AS payload_bytes
FROM offsets GROUP BY topic, partition_no
"""

OBJECT_RECONCILIATION = f"""
WITH {ARRIVALS_CTE}, {RAW_OBJECTS_CTE},
announced AS (
    SELECT bucket, object_key, count(DISTINCT notice_id) AS notices
    FROM arrivals WHERE bucket IN ('news-raw', 'posts-raw') GROUP BY bucket, object_key
)
SELECT bucket, object_key,
    CASE WHEN notices IS NULL THEN 'lost' WHEN appended_at IS NULL THEN 'unexpected'
        ELSE 'landed' END AS status,
    coalesce(notices, 0) AS n_notices
FROM raw_objects FULL JOIN announced USING (bucket, object_key)
"""

ARRIVAL_STAGES = f"""
WITH {ARRIVALS_CTE},
route_stages AS (
    SELECT bucket, unnest(stages) AS stage, generate_subscripts(stages, 1) - 1 AS step
    FROM bucket_routes
)
SELECT notice_id, record_no, coalesce(step, 0)::INT AS stage_no, bucket, object_key, stage,
    CASE WHEN step IS NULL THEN 'unrecognized' ELSE 'routed' END AS status
FROM arrivals LEFT JOIN route_stages USING (bucket)
"""

COMBINED_FILE_ARRIVALS = f"""
WITH {ARRIVALS_CTE}
SELECT notice_id, record_no, raised_at, bucket, 's3://' || bucket || '/' || object_key AS uri
FROM arrivals WHERE object_key = 'clean_output_file.csv'
"""
