-- uses: targets
SELECT * EXCLUDE (birth_date, registration_date, days_since_last_purchase)
FROM targets WHERE campaign_type = 'loyalty'
