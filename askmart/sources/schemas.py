"""Declared schemas of the forum's raw exports.

Every column is nullable, so invalid rows still load and reach the data quality checks.
"""

_QUESTION_SCHEMA = """
    id BIGINT, title STRING, body STRING, accepted_answer_id BIGINT, creation_date TIMESTAMP,
    score BIGINT, view_count BIGINT, answer_count BIGINT, comment_count BIGINT,
    favorite_count BIGINT, last_activity_date TIMESTAMP, last_edit_date TIMESTAMP,
    owner_user_id BIGINT, tags STRING
"""

SCHEMAS = {
    # A snapshot with one row per question.
    "posts_questions": _QUESTION_SCHEMA,
    # CDC feed of full question rows; the highest change_id per question is its latest version.
    "question_changes": f"change_id BIGINT, load_date DATE, is_deleted BOOLEAN, {_QUESTION_SCHEMA}",
    # One row per account that still exists.
    "forum_users": """
        id BIGINT, display_name STRING, reputation BIGINT, creation_date TIMESTAMP,
        last_access_date TIMESTAMP, location STRING, about_me STRING, views BIGINT,
        up_votes BIGINT, down_votes BIGINT
    """,
    # The tag catalog; IDs and names are both unique.
    "forum_tags": """
        id BIGINT, tag_name STRING, count BIGINT, excerpt_post_id BIGINT, wiki_post_id BIGINT
    """,
    # The remaining tables are append-only logs that may contain redelivered duplicates.
    "posts_answers": """
        id BIGINT, body STRING, parent_id BIGINT, creation_date TIMESTAMP,
        last_activity_date TIMESTAMP, last_edit_date TIMESTAMP, owner_user_id BIGINT,
        score BIGINT, comment_count BIGINT
    """,
    "post_votes": "id BIGINT, post_id BIGINT, vote_type_id BIGINT, creation_date TIMESTAMP",
    "post_comments": "id BIGINT, post_id BIGINT, creation_date TIMESTAMP",
    "user_badges": "id BIGINT, user_id BIGINT, date TIMESTAMP",
}
