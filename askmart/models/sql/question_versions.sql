-- Every version of every question with its derived columns; snapshot rows have no change_id.
SELECT
    * EXCLUDE (id) REPLACE (lower(v.tags) AS tags),
    id AS question_id,
    accepted_answer_id IS NOT NULL AS has_accepted_answer,
    last_edit_date IS NOT NULL AS has_been_edited,
    coalesce(answer_count > 0, false) AS is_answered,
    length(body) AS body_length,
    length(title) AS title_length,
    length(v.tags) - length(replace(v.tags, '|', '')) + 1 AS tag_count,
    nullif(array_to_string(list_sort(regexp_extract_all(lower(v.tags), '[^|]+')), '|'), '')
        AS tags_group
FROM (
    SELECT *, false AS is_deleted FROM posts_questions
    UNION ALL BY NAME
    SELECT DISTINCT * FROM question_changes
) AS v
