WITH counts AS (
    SELECT
        count(DISTINCT id) FILTER (id_copies > 1) AS "unique tag_id",
        count(DISTINCT tag_name) FILTER (name_copies > 1) AS "unique tag_name",
        count(*) - count(id) AS "not_null tag_id",
        count(*) - count(tag_name) AS "not_null tag_name",
        count(*) - count("count") AS "not_null COUNTER",
        count_if("count" < 0) AS "minimum COUNTER",
        count_if(NOT regexp_full_match(tag_name, '[a-z0-9+#.-]+')) AS "pattern tag_name"
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY id) AS id_copies,
            count(*) OVER (PARTITION BY tag_name) AS name_copies
        FROM forum_tags
    )
), per_model AS (
    SELECT
        *,
        unnest(['stg_tags', 'dim_tags']) AS model,
        unnest(['questions_count', 'tag_volume']) AS counter
    FROM counts UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS(*)))
)
SELECT
    model,
    split_part(name, ' ', 1) AS kind,
    replace(split_part(name, ' ', 2), 'COUNTER', counter) AS subject,
    coalesce(n, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM per_model
WHERE model = 'stg_tags' OR kind <> 'pattern'
