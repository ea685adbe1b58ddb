-- Outcomes per equal-count bucket of all five numeric qualities.
-- uses: questions
WITH stacked AS (
    FROM questions UNPIVOT INCLUDE NULLS (
        value FOR quality IN (body_length, title_length, comment_count, score, view_count)
    )
), bucketed AS (
    SELECT *, ntile(if(quality = 'score', 4, 10)) OVER ascending AS decile
    FROM stacked
    WINDOW ascending AS (PARTITION BY quality ORDER BY value NULLS FIRST, question_id)
)
SELECT
    quality,
    decile,
    min(value) AS min_value,
    max(value) AS max_value,
    count(*) AS total_questions,
    round(100 * sum(answer_count) / total_questions) / 100 AS avg_answers_per_question,
    avg(is_answered::INT) AS answer_rate,
    avg(has_accepted_answer::INT) AS acceptance_rate
FROM bucketed
GROUP BY quality, decile
