-- uses: questions
WITH stacked AS (
    SELECT
        *,
        unnest(['tag_count', 'has_been_edited']) AS quality,
        unnest([tag_count::VARCHAR, has_been_edited::VARCHAR]) AS bucket
    FROM questions
)
SELECT
    quality,
    bucket,
    count(*) AS total_questions,
    round(100 * sum(answer_count) / total_questions) / 100 AS avg_answers_per_question,
    avg(is_answered::INT) AS answer_rate,
    avg(has_accepted_answer::INT) AS acceptance_rate
FROM stacked
GROUP BY quality, bucket
