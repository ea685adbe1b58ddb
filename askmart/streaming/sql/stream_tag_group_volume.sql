-- uses: questions
SELECT
    tags_group,
    count(*) AS tag_combination_volume,
    count(accepted_answer_id) AS questions_with_accepted_answer,
    count(DISTINCT tags) AS raw_spellings,
    max(creation_date) AS creation_date,
    max(last_edit_date) AS last_edit_date
FROM questions
GROUP BY tags_group
