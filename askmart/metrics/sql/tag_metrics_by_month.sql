-- uses: tag_days
SELECT
    tag_name,
    date_trunc('month', date_day)::DATE AS metric_month,
    sum(total_questions)::BIGINT AS tag_total_questions,
    sum(total_answers)::BIGINT AS tag_total_answers,
    sum(questions_with_accepted_answer)::BIGINT AS tag_questions_with_accepted_answer,
    sum(questions_with_answers)::BIGINT AS tag_questions_with_answers,
    sum(total_views)::BIGINT AS tag_total_views,
    sum(total_comments)::BIGINT AS tag_total_comments,
    sum(total_score)::BIGINT AS tag_total_score,
    sum(total_favorites)::BIGINT AS tag_total_favorites,
    tag_questions_with_accepted_answer / tag_total_questions AS tag_acceptance_rate,
    tag_total_answers / tag_total_questions AS tag_question_to_answer_ratio
FROM tag_days
GROUP BY tag_name, metric_month
