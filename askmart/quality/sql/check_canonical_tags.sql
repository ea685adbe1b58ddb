-- uses: canonical_tags
WITH counts AS (
    SELECT
        count(DISTINCT raw_tags) FILTER (copies > 1) AS "unique raw_tags",
        count(*) - count(COLUMNS(['raw_tags', 'tags_group', 'tag_combination', 'tags_group_id']))
            AS "not_null \0",
        count_if(tag_combination <> tags_group) AS "expression tag_combination",
        count_if(list_contains(pieces, '')) AS "pattern tags_group",
        count_if(pieces <> list_sort(pieces) OR list_contains(pieces, '')) AS "ordering tags_group"
    FROM (
        SELECT
            *,
            string_split(tags_group, '|') AS pieces,
            count(*) OVER (PARTITION BY raw_tags) AS copies
        FROM canonical_tags
    )
)
SELECT
    split_part(name, ' ', 1) AS kind,
    split_part(name, ' ', 2) AS subject,
    coalesce(n, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM counts UNPIVOT INCLUDE NULLS (n FOR name IN (COLUMNS(*)))
