-- uses: tag_pair_performance, tag_totals
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS neighbour
    FROM tag_pair_performance
    JOIN tag_totals AS a ON a.tag = tag_a
    JOIN tag_totals AS b ON b.tag = tag_b
    WHERE pair_questions >= 2 AND 20 * pair_questions >= a.questions + b.questions - pair_questions
), reachable (tag, member) AS (
    SELECT tag, tag FROM tag_totals
    UNION
    SELECT reachable.tag, neighbour FROM reachable JOIN links ON links.tag = member
)
SELECT
    tag,
    questions,
    (SELECT count(*) FROM links WHERE links.tag = tag_totals.tag) AS links,
    min(member) AS cluster_tag,
    count(*) AS cluster_size
FROM tag_totals
JOIN reachable USING (tag)
GROUP BY tag_totals.tag, questions
