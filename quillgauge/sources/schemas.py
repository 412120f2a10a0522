"""Input table schemas and CSV header mappings."""

SCHEMAS = {
    "reviews": (
        "row_id bigint, book_code string, title string, price double, user_id string, user_name string, "
        "helpfulness string, review_score string, review_time timestamp, review_summary string, "
        "review_text string, loaded_at timestamp"
    ),
    "books": (
        "row_id bigint, title string, description string, authors string, image string, preview_link string, "
        "publisher string, published_date string, categories string, ratings_count double"
    ),
    "author_profiles": (
        "author_id bigint, author_name string, work_count bigint, fan_count bigint, about string, born string, "
        "average_rating double, rating_count bigint, website string"
    ),
    "csv_files": "file_id bigint, dataset string, file_name string, file_bytes binary",
    "lexicon": "word string, polarity string",
}

# Numeric columns in cleaned CSV. All other columns are strings; types are never inferred.
CLEANED_TYPES = {
    "row_id": "bigint",
    "review_score": "double",
    "author_id": "bigint",
    "average_rating": "double",
    "rating_count": "bigint",
}

# Free-text columns that account for most of the data volume.
LONG_TEXT_COLUMNS = ("review_text", "description", "about")

# Maps column names to their raw CSV header names, where the two differ.
HEADER_NAMES = {
    "title": "Title",
    "review_score": "review/score",
    "review_text": "review/text",
    "author_name": "name",
}

# Columns the analysis requires in each dataset of a delivery.
REQUIRED_COLUMNS = {
    "reviews": ("title", "review_text"),
    "books": ("title", "authors"),
    "profiles": ("author_name",),
}
DATASETS = tuple(REQUIRED_COLUMNS)


def header_name(column: str) -> str:
    """Return the raw CSV header name for a column."""
    return HEADER_NAMES.get(column, column)
