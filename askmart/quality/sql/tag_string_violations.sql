-- uses: questions
SELECT
    tags AS raw_tags,
    tags_group AS reordered_tags,
    coalesce(tags_group, '') <> tags AS not_canonical,
    contains('|' || tags || '|', '||') AS has_empty_piece,
    regexp_matches(tags, '[^|a-z0-9+#.-]') AS has_bad_name,
    count(*) AS questions
FROM questions
WHERE not_canonical OR has_empty_piece OR has_bad_name
GROUP BY tags, tags_group
