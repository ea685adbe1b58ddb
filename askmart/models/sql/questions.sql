-- The questions of the snapshot with their derived columns.
SELECT
    * EXCLUDE (id) REPLACE (lower(q.tags) AS tags),
    id AS question_id,
    accepted_answer_id IS NOT NULL AS has_accepted_answer,
    last_edit_date IS NOT NULL AS has_been_edited,
    coalesce(answer_count > 0, false) AS is_answered,
    length(body) AS body_length,
    length(title) AS title_length,
    length(q.tags) - length(replace(q.tags, '|', '')) + 1 AS tag_count,
    nullif(array_to_string(list_sort(regexp_extract_all(lower(q.tags), '[^|]+')), '|'), '')
        AS tags_group
FROM posts_questions AS q
