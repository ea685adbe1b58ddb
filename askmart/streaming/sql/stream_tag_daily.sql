-- uses: tag_days
SELECT tag_name, date_day, forum_tags.id AS tag_id, tag_days.* EXCLUDE (tag_name, date_day)
FROM tag_days
LEFT JOIN forum_tags USING (tag_name)
