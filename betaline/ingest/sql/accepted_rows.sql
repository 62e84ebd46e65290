-- uses: parsed_feed
SELECT * EXCLUDE (reject_reason) FROM parsed_feed WHERE reject_reason IS NULL
