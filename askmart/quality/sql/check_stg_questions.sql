-- uses: questions
WITH counts AS (
    SELECT
        count(DISTINCT question_id) FILTER (copies > 1) AS "unique question_id",
        count(*) - count(COLUMNS([
            'question_id', 'title', 'has_accepted_answer', 'answer_count', 'comment_count',
            'creation_date', 'has_been_edited', 'score', 'tags', 'tag_count', 'title_length',
            'view_count'
        ])) AS "not_null \0",
        count_if(COLUMNS(['answer_count', 'comment_count', 'favorite_count', 'view_count']) < 0)
            AS "minimum \0",
        count_if(COLUMNS(['tag_count', 'title_length']) < 1) AS "minimum \0",
        count_if(creation_date < '2008-01-01') AS "minimum creation_date",
        count_if(has_accepted_answer = (accepted_answer_id IS NULL))
            AS "expression has_accepted_answer",
        count_if(has_been_edited = (last_edit_date IS NULL)) AS "expression has_been_edited",
        count(owner_user_id) FILTER (owner_user_id NOT IN (SELECT id FROM forum_users))
            AS "relationship owner_user_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY question_id) AS copies FROM questions)
)
SELECT
    split_part(name, ' ', 1) AS kind,
    split_part(name, ' ', 2) AS subject,
    coalesce(n, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', if(kind = 'relationship', 'warn', 'error')) AS status
FROM counts UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS(*)))
