-- uses: question_versions
WITH steps AS (
    SELECT *, lag(v) OVER (PARTITION BY question_id ORDER BY change_id NULLS FIRST) AS earlier
    FROM question_versions AS v
    WHERE NOT is_deleted
)
SELECT
    change_id,
    question_id,
    last_edit_date AS edited_at,
    row_number() OVER (PARTITION BY question_id ORDER BY change_id) AS edit_number,
    title IS DISTINCT FROM earlier.title AS title_changed,
    body IS DISTINCT FROM earlier.body AS body_changed,
    tags_group IS DISTINCT FROM earlier.tags_group AS tags_changed,
    coalesce(body_length, 0) - coalesce(earlier.body_length, 0) AS body_length_change
FROM steps
WHERE earlier.question_id IS NOT NULL
    AND last_edit_date IS NOT NULL
    AND last_edit_date IS DISTINCT FROM earlier.last_edit_date
