SELECT
    date_trunc('month', last_activity_date)::DATE AS activity_month,
    date_trunc('year', last_edit_date)::DATE AS edit_year,
    count(*) AS total_questions,
    count(*) FILTER (answer_count > 0) AS questions_with_answers,
    questions_with_answers / total_questions AS answer_rate,
    sum(view_count)::BIGINT AS total_views,
    total_views / total_questions AS avg_views_per_question
FROM posts_questions
WHERE accepted_answer_id IS NULL
GROUP BY activity_month, edit_year
