-- Yearly counts of the questions that carry just one of the compared tags.
SELECT
    lower(tags) AS tag,
    year(creation_date) AS question_year,
    count(*) AS asked,
    sum(answer_count)::BIGINT AS answers,
    count(accepted_answer_id) AS accepted
FROM posts_questions
WHERE tag IN ('python', 'dbt') AND question_year >= 2010
GROUP BY ALL
