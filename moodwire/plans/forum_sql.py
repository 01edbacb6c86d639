"""DuckDB reference SQL for the queries in `forum`."""

from moodwire.plans.shared_sql import POSTS_CTE

COMMUNITY_TOP_POSTS = f"""
WITH {POSTS_CTE}
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, id)::INT AS place, id, title,
    author_name AS author, score, upvote_ratio, number_of_comments, "time", permalink, url
FROM current_posts WHERE subreddit_id = 't5_hub00' QUALIFY place <= 300
"""

POST_SNAPSHOTS = f"""
WITH {POSTS_CTE}
SELECT run_date, id, title, author_name AS author, score, upvote_ratio, number_of_comments, "time",
    permalink, url, subreddit_id
FROM top_lists
"""

CURRENT_POSTS = f"""
WITH {POSTS_CTE},
first_fetches AS (SELECT id, min(fetched_at) AS first_at FROM forum_posts GROUP BY id)
SELECT id, title, author, score, num_comments, subreddit_id,
    timezone('UTC', first_at) AS first_fetched_at, timezone('UTC', fetched_at) AS last_fetched_at
FROM current_posts JOIN first_fetches USING (id)
"""

TOP_LIST_CHURN = f"""
WITH {POSTS_CTE},
lists AS (
    SELECT subreddit_id, run_date, count(*) AS n_now, lag(run_date) OVER runs AS previous_run_date,
        lag(count(*), 1, 0) OVER runs AS n_before
    FROM top_lists GROUP BY subreddit_id, run_date
    WINDOW runs AS (PARTITION BY subreddit_id ORDER BY run_date)
)
SELECT lists.subreddit_id, lists.run_date, previous_run_date, n_now - count(old.id) AS n_entered,
    count(old.id) AS n_kept, n_before - count(old.id) AS n_left,
    coalesce(sum(new.score - old.score), 0)::BIGINT AS score_gain
FROM lists
JOIN top_lists AS new USING (subreddit_id, run_date)
LEFT JOIN top_lists AS old
    ON old.subreddit_id = lists.subreddit_id AND old.run_date = previous_run_date
        AND old.id = new.id
GROUP BY lists.subreddit_id, lists.run_date, previous_run_date, n_now, n_before
"""

FREQUENT_TITLE_WORDS = rf"""
WITH {POSTS_CTE},
words AS (
    SELECT DISTINCT id, unnest(regexp_extract_all(lower(title), '\pL{{4,}}')) AS word
    FROM current_posts
)
SELECT word, count(*) AS approx_titles, (SELECT count(title) FROM current_posts) AS n_titles
FROM words GROUP BY word HAVING count(*) * 100 >= (SELECT count(title) FROM current_posts)
"""
