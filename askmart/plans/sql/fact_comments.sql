-- uses: posts
WITH placed AS (
    SELECT DISTINCT * FROM post_comments LEFT JOIN posts USING (post_id)
), threads AS (
    SELECT
        id,
        row_number() OVER thread AS depth,
        epoch_us(creation_date) - epoch_us(lag(creation_date, 1, posted_at) OVER thread) AS micros
    FROM placed
    WHERE post_id IS NOT NULL AND creation_date IS NOT NULL
    WINDOW thread AS (PARTITION BY post_id ORDER BY creation_date, id)
)
SELECT
    id AS comment_id, post_id, question_id, creation_date, depth,
    floor(micros / 1e6)::BIGINT AS response_seconds
FROM placed
LEFT JOIN threads USING (id)
