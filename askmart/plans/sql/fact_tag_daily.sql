-- uses: tag_days
SELECT
    md5(tag_name || '-' || coalesce(date_day::VARCHAR, '_dbt_utils_surrogate_key_null_'))
        AS tag_daily_id,
    forum_tags.id AS tag_id,
    tag_days.*
FROM tag_days
LEFT JOIN forum_tags USING (tag_name)
