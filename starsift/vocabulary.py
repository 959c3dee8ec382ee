"""Shared labels, sentinel values and keys for stored reviews and model replies."""

# Complaint topics in priority order, used for replies naming several topics and for report ties.
TOPICS = (
    "Advertisement",
    "Watching Experience",
    "Package",
    "Technical",
    "Network",
    "Others",
)
CATCH_ALL_TOPIC = "Others"

# Sentiment is derived from the star rating: above, at or below the neutral score.
SENTIMENTS = ("Positive", "Neutral", "Negative")
NEUTRAL_SCORE = 3
MIN_SCORE, MAX_SCORE = 1, 5

# Supported report options.
PERIODS = ("day", "week", "month")
LANGUAGES = ("Indonesian", "English")

# The storefront that reviews and listings are collected from.
HOME_LANG, HOME_COUNTRY = "id", "id"

# Sentinel for missing values in the legacy collection.
MISSING_SENTINEL = "empty"

# Pattern for a valid translation, and fallback replies for when the model never responds.
TRANSLATION_FORMAT = r"\[EN: [^\[\]]+\]\n?"
UNTRANSLATABLE = "Cannot be translated"
TRANSLATION_FALLBACK = "[EN: Cannot be translated]"
TOPIC_FALLBACK = "[Topic: Others]"

# Composite key of a review. The review ID comes first because sorts compare a prefix of the first
# key, and most app IDs share the same prefix.
REVIEW_KEY = ["review_id", "app_id"]

# Placeholder for a rolled-up dimension in a summary row.
ALL = "*"
