-- uses: refresh_fact_question, current_questions
WITH rebuilt AS (
    SELECT
        question_id, creation_date, accepted_answer_id, score, view_count, answer_count,
        comment_count, favorite_count
    FROM current_questions
)
SELECT
    question_id,
    CASE
        WHEN kept.question_id IS NULL THEN 'missed'
        WHEN live.question_id IS NULL THEN 'undeleted'
        ELSE 'stale'
    END AS drift,
    kept.answer_count AS stored_answer_count,
    live.answer_count AS current_answer_count,
    kept.view_count AS stored_view_count,
    live.view_count AS current_view_count
FROM (FROM refresh_fact_question EXCEPT FROM rebuilt) AS kept
FULL JOIN (FROM rebuilt EXCEPT FROM refresh_fact_question) AS live USING (question_id)
