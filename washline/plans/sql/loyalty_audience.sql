-- uses: selected
SELECT cnpj, campaign_type, customer_id, name, phone, last_purchase_date, purchase_count, total_spent
FROM selected WHERE campaign_type = 'loyalty'
