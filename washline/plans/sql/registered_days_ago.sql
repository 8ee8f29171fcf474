-- uses: customers
SELECT cnpj, id, name, cpf, phone, birth_ts, registered_ts FROM customers WHERE registration_day = DATE '2025-03-14'
