-- uses: tag_totals
SELECT
    coalesce(tag_name, tag) AS tag_name,
    id AS tag_id,
    "count" AS tag_volume,
    coalesce(questions, 0) AS counted_questions,
    tag_volume - counted_questions AS drift,
    CASE
        WHEN id IS NULL THEN 'unlisted'
        WHEN counted_questions = 0 THEN 'unused'
        WHEN drift = 0 THEN 'equal'
        ELSE 'differs'
    END AS status
FROM forum_tags
FULL JOIN tag_totals ON tag = tag_name
