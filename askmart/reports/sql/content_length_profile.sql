-- uses: bucket_profiles
SELECT * FROM bucket_profiles WHERE quality IN ('body_length', 'title_length')
