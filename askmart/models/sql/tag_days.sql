-- The tag measures per tag and day.
-- uses: questions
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
FROM (SELECT *, unnest(string_split(tags, '|')) AS tag_name FROM questions)
GROUP BY ALL
