-- uses: fact_tag_daily
WITH counts AS (
    SELECT
        count(DISTINCT tag_daily_id) FILTER (id_copies > 1) AS "unique tag_daily_id",
        count(DISTINCT (tag_name, date_day)) FILTER (copies > 1) AS "unique tag_name,date_day",
        count(*) - count(COLUMNS([
            'tag_daily_id', 'tag_name', 'date_day', 'total_questions', 'total_answers',
            'questions_with_accepted_answer', 'questions_with_answers', 'total_views',
            'total_comments', 'total_score'
        ])) AS "not_null \0",
        count_if(date_day < '2008-01-01') AS "minimum date_day",
        count_if(total_questions < 1) AS "minimum total_questions",
        count_if(COLUMNS([
            'total_answers', 'questions_with_accepted_answer', 'questions_with_answers',
            'total_views', 'total_comments', 'total_favorites'
        ]) < 0) AS "minimum \0",
        count_if(COLUMNS(['questions_with_accepted_answer', 'questions_with_answers'])
            > total_questions) AS "expression \0",
        count_if(total_answers < questions_with_answers) AS "expression total_answers"
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY tag_daily_id) AS id_copies,
            count(*) OVER (PARTITION BY tag_name, date_day) AS copies
        FROM fact_tag_daily
    )
)
SELECT
    split_part(name, ' ', 1) AS kind,
    split_part(name, ' ', 2) AS subject,
    coalesce(n, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM counts UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS(*)))
