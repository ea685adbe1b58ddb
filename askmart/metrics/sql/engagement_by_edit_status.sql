-- uses: questions
SELECT
    has_been_edited,
    count(*) AS total_questions,
    sum(answer_count) / total_questions AS avg_answers_per_question,
    sum(view_count) / total_questions AS avg_views_per_question,
    sum(comment_count) / total_questions AS avg_comments_per_question,
    sum(score) / total_questions AS avg_score_per_question,
    avg(is_answered::INT) AS answer_rate,
    avg(has_accepted_answer::INT) AS acceptance_rate
FROM questions
GROUP BY has_been_edited
