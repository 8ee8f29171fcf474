-- uses: targets_after_feed
SELECT * FROM targets_after_feed
