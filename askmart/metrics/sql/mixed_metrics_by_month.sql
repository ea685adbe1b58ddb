-- uses: questions
SELECT
    date_trunc('month', creation_date)::DATE AS metric_month,
    count(*) AS total_questions,
    avg(has_accepted_answer::INT) AS acceptance_rate,
    sum(list_unique(string_split(tags, '|')))::BIGINT AS tag_total_questions,
    sum(tag_count * has_accepted_answer::INT)::BIGINT AS tag_questions_with_accepted_answer,
    tag_questions_with_accepted_answer / tag_total_questions AS tag_acceptance_rate
FROM questions
GROUP BY metric_month
