"""Constants and schemas shared by all jobs."""

NEWS_TOPIC = "news_topic"
FORUM_TOPIC = "forum_topic"
FEED_TOPICS = (NEWS_TOPIC, FORUM_TOPIC)

# Raw zone bucket for each feed's messages.
RAW_BUCKETS = {NEWS_TOPIC: "news-raw", FORUM_TOPIC: "posts-raw"}

# Columns of the combined and enriched tables. The text is an article's description or a post's
# title. Exports capitalize the label column name because the dashboard expects it.
TEXT_COLUMN = "public_post_comments"
DATE_COLUMN = "published_date"
LABEL_COLUMN = "sentiments"
LABEL_HEADER = "Sentiments"
HOSTED_LOGITS_COLUMN = "hosted_logits"
COMBINED_COLUMNS = ("url", TEXT_COLUMN, DATE_COLUMN)
ENRICHED_COLUMNS = ("url", TEXT_COLUMN, LABEL_COLUMN, DATE_COLUMN)

# Sentiment labels in tie-break order, and the star ratings used as model classes.
LABELS = ("Negative", "Neutral", "Positive")
NEGATIVE, NEUTRAL, POSITIVE = LABELS
STARS = (1, 2, 3, 4, 5)

# News message keys and forum message header fields, in wire order.
ARTICLE_FIELDS = ("title", "description", "url", "publishedAt")
POST_FIELDS = (
    "id",
    "title",
    "author",
    "score",
    "upvote_ratio",
    "number_of_comments",
    "time",
    "permalink",
    "url",
    "subreddit_id",
)

# Fixed file names of the CSV exports.
NEWS_ARTICLES_FILE = "news_articles.csv"
CLEAN_NEWS_FILE = "clean_news_data.csv"
CLEAN_FORUM_FILE = "clean_forum_data.csv"
COMBINED_FILE = "clean_output_file.csv"
ENRICHED_FILE = "output_with_sentiments.csv"

MESSAGE_KEY = ("topic", "partition_no", "offset_no")
OBJECT_KEY = ("bucket", "object_key")

# JSON documents.
ARTICLE_SCHEMA = (
    "struct<title: string, description: string, url: string, publishedAt: string>"
)
SEARCH_RESPONSE_SCHEMA = (
    f"struct<totalResults: string, message: variant, articles: array<{ARTICLE_SCHEMA}>>"
)
NOTICE_SCHEMA = """struct<
    Records: array<struct<s3: struct<bucket: struct<name: string>, object: struct<key: string>>>>,
    job_index: bigint,
    jobs: array<string>>"""
MANIFEST_SCHEMA = """struct<
    fileLocations: array<struct<URIs: array<variant>>>,
    globalUploadSettings: struct<
        delimiter: string, textqualifier: string, containsHeader: string>>"""

# Input tables.
MESSAGE_SCHEMA = (
    "partition_no bigint, offset_no bigint, appended_at timestamp, payload binary"
)
TOPIC_MESSAGE_SCHEMA = f"topic string, {MESSAGE_SCHEMA}"
TABLE_SCHEMAS = {
    "news_responses": """response_id bigint, poller_id bigint, window_from timestamp,
        window_to timestamp, status_code int, body string""",
    "forum_posts": """id string, title string, author string, score bigint, upvote_ratio double,
        num_comments bigint, created_utc double, permalink string, url string,
        subreddit_id string, run_date string, fetched_at timestamp""",
    "topic_messages": TOPIC_MESSAGE_SCHEMA,
    "arrival_notices": "notice_id bigint, raised_at timestamp, body string",
    "bucket_routes": "bucket string, stages array<string>",
    "stored_files": "bucket string, object_key string, body string",
    "dataset_manifests": "manifest_id bigint, body string",
    "scoring_requests": "request_id bigint, content_type string, accept_type string, body string",
    "feed_items": """item_id bigint, file_id bigint, row_no bigint, url string,
        public_post_comments string, published_date string, hosted_logits array<float>""",
    "label_replies": "reply_id bigint, file_id bigint, replied_at timestamp, body string",
    "rated_texts": "text_id bigint, lang string, body string, stars int",
    "model_vocab": "token_id bigint, token string, weights array<float>",
}
