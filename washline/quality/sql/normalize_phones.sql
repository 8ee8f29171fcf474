-- uses: customers
SELECT cnpj, customer_id, phone AS raw_phone, length(digits)::INT AS n_digits, dialled AS phone,
       NOT reachable AS rejected
FROM customers
