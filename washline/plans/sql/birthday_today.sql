-- uses: customers
SELECT cnpj, id, name, cpf, phone, birth_ts, registered_ts FROM customers WHERE strftime(birth_ts, '%m-%d') = '03-15'
