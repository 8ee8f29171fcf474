-- uses: customers
SELECT cnpj, id, name, cpf, phone, birth_ts, registered_ts,
       birth_text AS birth_date, registration_text AS registration_date
FROM customers
