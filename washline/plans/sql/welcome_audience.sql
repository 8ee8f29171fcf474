-- uses: selected
SELECT cnpj, campaign_type, customer_id, name, phone, registration_date
FROM selected WHERE campaign_type = 'welcome'
