-- uses: current_questions
WITH trials AS (
    SELECT model, unnest([1, 3, 7, 30, 90, 365])::BIGINT AS lookback_days
    FROM (VALUES ('fact_question'), ('dim_question')) AS models (model)
), aged AS (
    SELECT
        question_id,
        change_id,
        (SELECT max(creation_date) FROM posts_questions) - creation_date AS age,
        (SELECT max(last_edit_date) FROM posts_questions) - last_edit_date AS edit_age
    FROM current_questions
)
SELECT
    model,
    lookback_days,
    count(question_id) AS batch_questions,
    (SELECT count(change_id) FROM aged) AS changed_questions,
    count(change_id) / nullif((SELECT count(change_id) FROM aged), 0) AS coverage
FROM trials
LEFT JOIN aged ON if(model = 'fact_question', age, least(age, edit_age)) <= to_days(lookback_days)
GROUP BY model, lookback_days
