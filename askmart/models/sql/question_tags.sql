-- Each question once per distinct non-empty tag.
-- uses: questions
SELECT *, unnest(list_distinct(regexp_extract_all(tags, '[^|]+'))) AS tag FROM questions
