-- uses: questions
WITH qualities (quality, value_index) AS (
    VALUES
        ('body_length', 1), ('title_length', 2), ('tag_count', 3), ('has_been_edited', 4),
        ('comment_count', 5), ('score', 6), ('view_count', 7)
), wanted AS (
    SELECT
        *,
        unnest(['answer_count', 'is_answered', 'is_accepted']) AS outcome,
        unnest([8, 9, 10]) AS outcome_index
    FROM qualities
), observed AS (
    SELECT
        unnest(range(1, 8)) AS value_index,
        [
            body_length, title_length, tag_count, has_been_edited::INT, comment_count, score,
            view_count, answer_count, is_answered::INT, has_accepted_answer::INT
        ] AS cells
    FROM questions
), points AS (
    SELECT quality, outcome, cells[value_index] AS x, cells[outcome_index] AS y
    FROM wanted
    LEFT JOIN observed USING (value_index)
)
SELECT quality, outcome, count(x + y) AS questions, nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
FROM points
GROUP BY ALL
