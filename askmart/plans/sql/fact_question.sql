SELECT
    id AS question_id, creation_date, accepted_answer_id, score, view_count, answer_count,
    comment_count, favorite_count
FROM posts_questions
