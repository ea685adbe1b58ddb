-- uses: question_tags
WITH totals AS (
    SELECT
        tag,
        count(*) AS total_questions,
        coalesce(sum(answer_count), 0)::BIGINT AS total_answers,
        total_answers / total_questions AS avg_answers_per_question,
        count(accepted_answer_id) / total_questions AS acceptance_rate
    FROM question_tags
    WHERE year(creation_date) = 2025
        AND tag IN (SELECT tag_name FROM forum_tags WHERE "count" > 10000)
    GROUP BY tag
)
SELECT
    *,
    rank() OVER (ORDER BY total_answers DESC) AS answers_rank,
    rank() OVER (ORDER BY avg_answers_per_question DESC) AS avg_answers_rank,
    rank() OVER (ORDER BY acceptance_rate DESC) AS acceptance_rank
FROM totals
