-- uses: check_stg_questions, check_stg_answers, check_stg_users, check_tag_catalog
-- uses: check_canonical_tags, check_dim_question, check_fact_question, check_fact_tag_daily
-- uses: questions, tag_days, time_spine
WITH short_tags AS (
    FROM (SELECT tags_group, count(*) AS alone FROM questions WHERE tag_count = 1 GROUP BY 1)
    JOIN (SELECT tag_name, sum(total_questions) AS total FROM tag_days GROUP BY 1)
        ON tag_name = tags_group AND total < alone
), remaining (model, kind, subject, failures) AS (
    SELECT 'fact_tag_daily', 'reconciliation', 'total_questions', count(*) FROM short_tags
    UNION ALL
    SELECT
        'time_spine',
        unnest(['unique', 'not_null', 'minimum']),
        'date_day',
        unnest([
            count(date_day) - count(DISTINCT date_day),
            count(*) - count(date_day),
            count(*) FILTER (date_day < '2008-01-01')
        ])
    FROM time_spine
), results AS (
    SELECT 'stg_questions' AS model, * FROM check_stg_questions
    UNION ALL BY NAME SELECT 'stg_answers' AS model, * FROM check_stg_answers
    UNION ALL BY NAME SELECT 'stg_users' AS model, * FROM check_stg_users
    UNION ALL BY NAME SELECT 'canonical_tags' AS model, * FROM check_canonical_tags
    UNION ALL BY NAME SELECT 'dim_question' AS model, * FROM check_dim_question
    UNION ALL BY NAME SELECT 'fact_question' AS model, * FROM check_fact_question
    UNION ALL BY NAME SELECT 'fact_tag_daily' AS model, * FROM check_fact_tag_daily
    UNION ALL BY NAME SELECT * FROM check_tag_catalog
    UNION ALL BY NAME SELECT * FROM remaining
), rated AS (
    SELECT
        model,
        kind,
        subject,
        if(kind = 'relationship' AND model LIKE 'stg%', 'warn', 'error') AS severity,
        failures,
        if(failures = 0, 'pass', severity) AS status
    FROM results
)
SELECT *, if(bool_or(status = 'error') OVER (), 'failed', 'passed') AS run_status FROM rated
