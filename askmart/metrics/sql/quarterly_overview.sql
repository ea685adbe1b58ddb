-- What a metric query returns when it names no metrics.
-- uses: questions
SELECT
    date_trunc('quarter', creation_date)::DATE AS metric_time__quarter,
    count(*) AS total_questions,
    avg(is_answered::INT) AS answer_rate,
    avg(has_accepted_answer::INT) AS acceptance_rate,
    sum(list_unique(string_split(tags, '|')))::BIGINT AS tag_total_questions
FROM questions
GROUP BY ALL
