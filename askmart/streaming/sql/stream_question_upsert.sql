-- uses: current_questions
SELECT
    question_id, change_id, title, body_length, tags, tag_count, accepted_answer_id, creation_date,
    last_edit_date, owner_user_id, score, view_count, answer_count, comment_count, favorite_count
FROM current_questions
