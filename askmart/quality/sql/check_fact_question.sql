-- uses: fact_question, dim_question
WITH counts AS (
    SELECT
        count(DISTINCT question_id) FILTER (copies > 1) AS "unique question_id",
        count(*) - count(COLUMNS([
            'question_id', 'creation_date', 'score', 'view_count', 'answer_count', 'comment_count'
        ])) AS "not_null \0",
        count_if(COLUMNS(['view_count', 'answer_count', 'comment_count', 'favorite_count']) < 0)
            AS "minimum \0",
        count_if(creation_date < '2008-01-01') AS "minimum creation_date",
        count_if(question_id NOT IN (SELECT question_id FROM dim_question))
            AS "relationship question_id",
        abs(count(*) - (SELECT count(*) FROM dim_question)) AS "row_count dim_question"
    FROM (SELECT *, count(*) OVER (PARTITION BY question_id) AS copies FROM fact_question)
)
SELECT
    split_part(name, ' ', 1) AS kind,
    split_part(name, ' ', 2) AS subject,
    coalesce(n, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM counts UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS(*)))
