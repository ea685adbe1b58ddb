-- uses: questions
SELECT
    question_id, title, body_length, title_length, has_been_edited, tag_count, tags_group,
    tags_group AS tag_combination,
    if(tags IS NULL, NULL, coalesce(md5(tags_group), 'f14cc5cdce0420f4a5a6b6d9d7b85f39'))
        AS tags_group_id,
    count(*) OVER (PARTITION BY tags_group) AS tag_combination_volume,
    has_accepted_answer, creation_date, last_activity_date, last_edit_date, owner_user_id,
    accepted_answer_id
FROM questions
