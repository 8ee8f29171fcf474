-- uses: targets
SELECT * EXCLUDE (birth_date, registration_date, purchase_count, total_spent)
FROM targets WHERE campaign_type = 'reactivation'
