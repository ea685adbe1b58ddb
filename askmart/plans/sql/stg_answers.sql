SELECT
    id AS answer_id, body, comment_count, creation_date, last_activity_date, last_edit_date,
    owner_user_id, parent_id AS question_id, score
FROM posts_answers
