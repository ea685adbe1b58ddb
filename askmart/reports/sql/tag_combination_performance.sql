-- uses: questions
WITH totals AS (
    SELECT
        tags_group AS tag_combination,
        tag_count AS count_tags,
        count(*) AS count_questions,
        sum(answer_count)::BIGINT AS count_answers,
        count(accepted_answer_id) AS questions_with_accepted,
        count_questions - questions_with_accepted AS questions_without_accepted,
        questions_with_accepted / count_questions AS acceptance_rate
    FROM questions
    GROUP BY tags_group, tag_count
)
SELECT *, if(count_questions > 1000, row_number() OVER ranking, NULL) AS report_position
FROM totals
WINDOW ranking AS (
    PARTITION BY count_questions > 1000
    ORDER BY acceptance_rate DESC, tag_combination NULLS FIRST, count_tags NULLS FIRST
)
