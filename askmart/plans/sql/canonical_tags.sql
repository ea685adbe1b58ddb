-- uses: questions
SELECT
    tags AS raw_tags,
    tags_group,
    tags_group AS tag_combination,
    coalesce(md5(tags_group), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS tags_group_id,
    max(creation_date) AS creation_date,
    max(last_edit_date) AS last_edit_date
FROM questions
WHERE tags IS NOT NULL
GROUP BY tags, tags_group
