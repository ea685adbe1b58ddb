-- uses: question_tags
WITH waits AS (
    SELECT
        q.id AS question_id,
        min(epoch_us(a.creation_date) - epoch_us(q.creation_date)) // 1000000 AS seconds
    FROM posts_questions AS q
    JOIN posts_answers AS a ON a.parent_id = q.id AND a.creation_date >= q.creation_date
    GROUP BY q.id
), per_tag AS (
    SELECT
        tag,
        count(*) AS questions,
        count(seconds) AS n,
        list(seconds ORDER BY seconds NULLS LAST) AS ascending
    FROM question_tags
    LEFT JOIN waits USING (question_id)
    GROUP BY tag
)
SELECT
    tag,
    questions,
    n AS answered_questions,
    ascending[(n + 1) // 2] AS median_seconds,
    ascending[(9 * n + 9) // 10] AS p90_seconds
FROM per_tag
