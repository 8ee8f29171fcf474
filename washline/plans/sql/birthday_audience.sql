-- uses: selected
SELECT cnpj, campaign_type, customer_id, name, phone, birth_date, registration_date
FROM selected WHERE campaign_type = 'birthday'
