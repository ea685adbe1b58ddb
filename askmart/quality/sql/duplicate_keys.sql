WITH keyed (table_name, key_columns, key_value, whole_row) AS (
    SELECT 'posts_answers', 'id', id::VARCHAR, t::VARCHAR FROM posts_answers AS t
    UNION ALL
    SELECT 'post_comments', 'id', id::VARCHAR, t::VARCHAR FROM post_comments AS t
    UNION ALL
    SELECT 'post_votes', 'id', id::VARCHAR, t::VARCHAR FROM post_votes AS t
    UNION ALL
    SELECT 'user_badges', 'id', id::VARCHAR, t::VARCHAR FROM user_badges AS t
    UNION ALL
    SELECT 'question_changes', 'change_id', change_id::VARCHAR, t::VARCHAR
    FROM question_changes AS t
    UNION ALL
    SELECT 'question_changes', 'id,load_date', id || ',' || load_date, t::VARCHAR
    FROM question_changes AS t
)
SELECT
    table_name, key_columns, key_value,
    count(*) AS copies,
    count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING copies > 1
