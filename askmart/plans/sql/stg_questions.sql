-- uses: questions
SELECT
    question_id, title, body, accepted_answer_id, has_accepted_answer, answer_count, comment_count,
    creation_date, favorite_count, last_activity_date, last_edit_date, owner_user_id, score, tags,
    view_count, body_length, title_length, has_been_edited, tag_count
FROM questions
