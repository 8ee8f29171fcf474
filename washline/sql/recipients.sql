-- One selected row per business, campaign and id, with the phone in dialling form.
-- uses: selected
SELECT * EXCLUDE (dialled) REPLACE (dialled AS phone)
FROM selected
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj, campaign_type, customer_id
    ORDER BY purchase_count, name NULLS FIRST, dialled, birth_date, registration_date NULLS FIRST,
             last_purchase_date, total_spent NULLS FIRST) = 1
