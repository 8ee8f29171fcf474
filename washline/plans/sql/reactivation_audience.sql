-- uses: selected
SELECT cnpj, campaign_type, customer_id, name, phone, last_purchase_date, days_since_last_purchase
FROM selected WHERE campaign_type = 'reactivation'
