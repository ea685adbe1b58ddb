-- uses: fact_question, recent_questions
WITH batch AS (
    SELECT
        question_id, creation_date, accepted_answer_id, score, view_count, answer_count,
        comment_count, favorite_count
    FROM recent_questions
    WHERE is_newly_created
)
SELECT * FROM batch
UNION ALL
SELECT * FROM fact_question ANTI JOIN batch USING (question_id)
