-- uses: tag_days
WITH totals AS (
    SELECT
        tag_name AS tag,
        sum(total_questions)::BIGINT AS count_questions,
        sum(questions_with_accepted_answer)::BIGINT AS questions_with_accepted,
        count_questions - questions_with_accepted AS questions_without_accepted,
        questions_with_accepted / count_questions AS acceptance_rate
    FROM tag_days
    GROUP BY tag_name
)
SELECT *, if(count_questions > 10000, row_number() OVER ranking, NULL) AS report_position
FROM totals
WINDOW ranking AS (PARTITION BY count_questions > 10000 ORDER BY acceptance_rate DESC, tag)
