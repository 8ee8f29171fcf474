-- uses: profiles
SELECT cnpj, cpf, last_purchase_ts, days_since_last_purchase FROM profiles WHERE days_since_last_purchase >= 90
