-- uses: history
SELECT * EXCLUDE (day) FROM history WHERE campaign_type = 'loyalty'
