-- uses: bucket_profiles
SELECT * FROM bucket_profiles WHERE quality IN ('comment_count', 'score', 'view_count')
