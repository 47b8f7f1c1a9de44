-- uses: segment_profile
FROM segment_profile
