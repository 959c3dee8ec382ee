"""Parse full-history JSON Lines exports, which may contain truncated or mistyped records."""

from pyspark.sql import DataFrame

from starsift.sources.json_lines import parse_objects
from starsift.sources.schemas import REVIEW

# Maps export field names to review column names.
EXPORT_FIELDS = {
    "reviewId": "review_id",
    "userName": "user_name",
    "userImage": "user_image",
    "content": "content_original",
    "score": "score",
    "thumbsUpCount": "thumbs_up_count",
    "reviewCreatedVersion": "review_created_version",
    "at": "reviewed_at",
    "replyContent": "reply_content",
    "repliedAt": "replied_at",
}


def parse_history(lines: DataFrame) -> DataFrame:
    """Add the parsed review columns and a rejection `reason` (null if valid) to each line."""
    field_mapping = {field: REVIEW[column] for field, column in EXPORT_FIELDS.items()}
    return parse_objects(lines, field_mapping, required=["reviewId"])
