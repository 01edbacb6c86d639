"""DuckDB reference SQL for the queries in `cleaning`."""

EXPORTED_ITEMS = """
SELECT item_id, nullif(url, '') AS url, nullif(public_post_comments, '') AS public_post_comments,
    nullif(published_date, '') AS published_date
FROM feed_items
"""
