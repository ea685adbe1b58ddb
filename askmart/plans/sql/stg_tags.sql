SELECT * RENAME (id AS tag_id, "count" AS questions_count) FROM forum_tags
