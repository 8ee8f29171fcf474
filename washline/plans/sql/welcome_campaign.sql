-- uses: targets
SELECT * EXCLUDE (birth_date, last_purchase_date, days_since_last_purchase, purchase_count, total_spent)
FROM targets WHERE campaign_type = 'welcome'
