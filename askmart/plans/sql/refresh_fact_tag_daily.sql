-- uses: tag_days, current_questions
WITH rebuilt AS (
    SELECT
        tag_name,
        date_trunc('day', creation_date) AS date_day,
        count(DISTINCT question_id) AS total_questions,
        sum(answer_count)::BIGINT AS total_answers,
        count(accepted_answer_id) AS questions_with_accepted_answer,
        count(*) FILTER (is_answered) AS questions_with_answers,
        sum(view_count)::BIGINT AS total_views,
        sum(comment_count)::BIGINT AS total_comments,
        sum(score)::BIGINT AS total_score,
        sum(favorite_count)::BIGINT AS total_favorites
    FROM (SELECT *, unnest(string_split(tags, '|')) AS tag_name FROM current_questions)
    GROUP BY ALL
), actions AS (
    SELECT
        coalesce(fresh.tag_name, gone.tag_name) AS tag_name,
        coalesce(fresh.date_day, gone.date_day) AS date_day,
        CASE
            WHEN gone.tag_name IS NULL THEN 'insert'
            WHEN fresh.tag_name IS NULL THEN 'delete'
            ELSE 'update'
        END AS action,
        fresh.* EXCLUDE (tag_name, date_day)
    FROM (FROM rebuilt EXCEPT FROM tag_days) AS fresh
    FULL JOIN (FROM tag_days EXCEPT FROM rebuilt) AS gone
        ON fresh.tag_name = gone.tag_name AND fresh.date_day IS NOT DISTINCT FROM gone.date_day
)
SELECT
    tag_name, date_day, action, forum_tags.id AS tag_id,
    actions.* EXCLUDE (tag_name, date_day, action)
FROM actions
LEFT JOIN forum_tags USING (tag_name)
