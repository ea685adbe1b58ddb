-- uses: answers
SELECT
    q.id AS question_id,
    q.creation_date AS asked_at,
    count(*) AS first_day_answers,
    first(a.id ORDER BY a.creation_date, a.id) AS first_answer_id,
    min(a.creation_date) AS first_answer_at
FROM posts_questions AS q
JOIN answers AS a ON a.parent_id = q.id
WHERE a.creation_date BETWEEN q.creation_date AND q.creation_date + INTERVAL 24 HOURS
GROUP BY ALL
