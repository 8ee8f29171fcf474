-- uses: customers
SELECT cnpj, id, name, cpf, phone, birth_ts, registered_ts, DATE '2025-03-15' AS today FROM customers
