-- uses: ntile_segments
FROM ntile_segments
