SELECT
    lower(tags) AS tags_group,
    date_trunc('year', creation_date)::DATE AS metric_year,
    1::BIGINT AS tag_count,
    count(*) AS total_questions,
    sum(answer_count)::BIGINT AS total_answers,
    total_answers / total_questions AS question_to_answer_ratio,
    count(accepted_answer_id) / total_questions AS acceptance_rate
FROM posts_questions
WHERE tags_group IN ('python', 'dbt')
GROUP BY tags_group, metric_year
