-- uses: refreshed_questions, current_questions
WITH alone AS (
    SELECT tags AS tag_name, count(*) AS dim_questions_count
    FROM refreshed_questions
    WHERE tags <> '' AND NOT contains(tags, '|')
    GROUP BY tags
), carried AS (
    SELECT tag_name, count(DISTINCT question_id) AS mart_questions_count
    FROM (SELECT question_id, unnest(string_split(tags, '|')) AS tag_name FROM current_questions)
    GROUP BY tag_name
)
SELECT * FROM alone JOIN carried USING (tag_name) WHERE mart_questions_count < dim_questions_count
