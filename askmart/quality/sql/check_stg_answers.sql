-- uses: stg_answers
WITH counts AS (
    SELECT
        count(DISTINCT answer_id) FILTER (copies > 1) AS "unique answer_id",
        count(*) - count(COLUMNS([
            'answer_id', 'comment_count', 'creation_date', 'question_id', 'score'
        ])) AS "not_null \0",
        count_if(comment_count < 0) AS "minimum comment_count",
        count_if(creation_date < '2008-01-01') AS "minimum creation_date",
        count(owner_user_id) FILTER (owner_user_id NOT IN (SELECT id FROM forum_users))
            AS "relationship owner_user_id",
        count(question_id) FILTER (question_id NOT IN (SELECT id FROM posts_questions))
            AS "relationship question_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY answer_id) AS copies FROM stg_answers)
)
SELECT
    split_part(name, ' ', 1) AS kind,
    split_part(name, ' ', 2) AS subject,
    coalesce(n, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', if(kind = 'relationship', 'warn', 'error')) AS status
FROM counts UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS(*)))
