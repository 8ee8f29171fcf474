-- Customer rows keyed by their id as text.
-- uses: customers
SELECT cnpj, customer_id, name, cpf, phone, birth_ts, registered_ts FROM customers
