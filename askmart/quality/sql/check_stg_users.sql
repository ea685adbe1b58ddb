-- uses: stg_users
WITH counts AS (
    SELECT
        count(DISTINCT user_id) FILTER (copies > 1) AS "unique user_id",
        count(*) - count(COLUMNS([
            'user_id', 'reputation', 'creation_date', 'profile_views', 'up_votes', 'down_votes'
        ])) AS "not_null \0",
        count_if(COLUMNS(['profile_views', 'up_votes', 'down_votes']) < 0) AS "minimum \0",
        count_if(reputation < 1) AS "minimum reputation",
        count_if(creation_date < '2008-01-01') AS "minimum creation_date"
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS copies FROM stg_users)
)
SELECT
    split_part(name, ' ', 1) AS kind,
    split_part(name, ' ', 2) AS subject,
    coalesce(n, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM counts UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS(*)))
