-- uses: time_spine
SELECT
    date_day,
    count(id) AS total_questions,
    coalesce(sum(answer_count), 0)::BIGINT AS total_answers,
    count(accepted_answer_id) AS questions_with_accepted_answer,
    questions_with_accepted_answer / nullif(total_questions, 0) AS acceptance_rate,
    (sum(count(id)) OVER (ORDER BY date_day))::BIGINT AS cumulative_questions
FROM time_spine
LEFT JOIN posts_questions ON creation_date::DATE = date_day
GROUP BY date_day
