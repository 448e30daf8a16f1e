"""Schemas for input tables and files, and default values shared across jobs."""

CLASSIFIER_TASKS = ("sentiment", "emotion", "intention")
LABEL_TASKS = (*CLASSIFIER_TASKS, "theme")

ENGLISH = "en"
UNKNOWN_LANGUAGE = "unknown"
VIDEOS_PER_TOPIC = 100
COMMENTS_PER_VIDEO = 1000

COMMENT_DETAILS = (
    "comment",
    "author",
    "author_channel_id",
    "published_at",
    "like_count",
    "reply_count",
)
COMMENT_COLUMNS = ("comment_id", "video_id", *COMMENT_DETAILS)
RESULT_COLUMNS = ("comment", *LABEL_TASKS)

PAGE_RESPONSE_SCHEMA = (
    "page_no int, page_token string, fetched_at timestamp, body string, "
    "error struct<message: string, details: array<struct<reason: string>>>"
)
COMMENT_SCHEMA = (
    "comment_id string, video_id string, comment string, author string, author_channel_id string, "
    "published_at timestamp, like_count bigint, reply_count bigint"
)

# Record schemas for the JSON exchange files. Field names match those used by single-machine runs.
COMMENT_RECORD_SCHEMA = (
    "videoId string, comment string, author string, authorChannelId string, publishedAt string, "
    "likeCount bigint, replyCount bigint"
)
RESULT_RECORD_SCHEMA = (
    "comment string, sentiment string, emotion string, intention string, theme string"
)

TABLE_SCHEMAS = {
    "search_topics": "topic_pos bigint, category string, topic string",
    "search_pages": f"fetch_id bigint, topic string, {PAGE_RESPONSE_SCHEMA}",
    "thread_pages": f"fetch_id bigint, video_id string, {PAGE_RESPONSE_SCHEMA}",
    "video_id_lines": "line_no bigint, line string",
    "stored_comments": f"record_no bigint, {COMMENT_SCHEMA}, collected_at timestamp",
    "stored_results": f"result_no bigint, comment_id string, {RESULT_RECORD_SCHEMA}",
    "json_files": "file_id bigint, kind string, path string, content string",
    "model_outputs": (
        "output_id bigint, comment_id string, scored_at timestamp, sentiment_logits array<float>, "
        "emotion_logits array<float>, intention_logits array<float>, theme_logits array<array<float>>"
    ),
    "language_samples": "sample_id bigint, text string, lang string",
    "emoji_names": "emoji string, name string",
    "model_classes": "task string, label_pos int, label string, bias bigint",
    "model_weights": "task string, label_pos int, token string, weight bigint, other_weight bigint",
}
