-- uses: contacts, profiles
SELECT cnpj, cpf, c.* EXCLUDE (cnpj, cpf), purchase_count, total_spent, period_last_ts AS last_purchase_ts
FROM contacts c JOIN profiles USING (cnpj, cpf)
WHERE purchase_count > 0
