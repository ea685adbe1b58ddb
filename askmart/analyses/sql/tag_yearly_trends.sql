-- uses: question_tags
WITH years AS (
    SELECT year(creation_date) AS question_year, count(*) AS asked FROM posts_questions GROUP BY ALL
), tag_years AS (
    SELECT
        tag,
        year(creation_date) AS question_year,
        count(*) AS total_questions,
        avg(has_accepted_answer::INT) AS acceptance_rate
    FROM question_tags
    GROUP BY ALL
)
SELECT
    tag,
    question_year,
    total_questions,
    total_questions / asked AS year_share,
    rank() OVER (PARTITION BY question_year ORDER BY total_questions DESC) AS year_rank,
    acceptance_rate,
    lag(question_year) OVER history AS prev_year,
    total_questions / lag(total_questions) OVER history - 1 AS question_growth,
    lag(acceptance_rate) OVER history AS prev_year_rate
FROM tag_years
JOIN years USING (question_year)
WINDOW history AS (PARTITION BY tag ORDER BY question_year)
