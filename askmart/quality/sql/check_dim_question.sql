-- uses: dim_question, fact_question
WITH counts AS (
    SELECT
        count(DISTINCT question_id) FILTER (copies > 1) AS "unique question_id",
        count(*) - count(COLUMNS([
            'question_id', 'title', 'title_length', 'has_been_edited', 'tag_count', 'tags_group',
            'tag_combination', 'tag_combination_volume', 'has_accepted_answer', 'creation_date',
            'tags_group_id'
        ])) AS "not_null \0",
        count_if(COLUMNS(['title_length', 'tag_count', 'tag_combination_volume']) < 1)
            AS "minimum \0",
        count_if(creation_date < '2008-01-01') AS "minimum creation_date",
        count_if(has_accepted_answer = (accepted_answer_id IS NULL))
            AS "expression has_accepted_answer",
        count_if(has_been_edited = (last_edit_date IS NULL)) AS "expression has_been_edited",
        count_if(tag_combination <> tags_group) AS "expression tag_combination",
        count_if(question_id NOT IN (SELECT question_id FROM fact_question))
            AS "relationship question_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY question_id) AS copies FROM dim_question)
)
SELECT
    split_part(name, ' ', 1) AS kind,
    split_part(name, ' ', 2) AS subject,
    coalesce(n, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM counts UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS(*)))
