-- uses: contacts, profiles
SELECT cnpj, cpf, * EXCLUDE (cnpj, cpf) FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.cnpj = c.cnpj AND p.cpf = c.cpf AND recent_voucher)
