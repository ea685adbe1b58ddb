-- uses: questions
SELECT
    grain,
    date_trunc(grain, creation_date)::DATE AS period_start,
    count(*) AS total_questions,
    sum(answer_count)::BIGINT AS total_answers,
    avg(is_answered::INT) AS answer_rate,
    avg(has_accepted_answer::INT) AS acceptance_rate
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM questions)
GROUP BY ALL
