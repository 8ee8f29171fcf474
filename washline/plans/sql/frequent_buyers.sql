-- uses: profiles
SELECT cnpj, cpf, purchase_count, total_spent, period_last_ts AS last_purchase_ts
FROM profiles WHERE purchase_count >= 5
