SELECT * RENAME (id AS tag_id, "count" AS tag_volume) FROM forum_tags
