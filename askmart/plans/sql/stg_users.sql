SELECT * RENAME (id AS user_id, views AS profile_views) FROM forum_users
