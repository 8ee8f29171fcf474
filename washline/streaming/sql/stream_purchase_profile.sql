-- uses: profiles
SELECT cnpj, cpf, last_purchase_ts, last_voucher_ts, purchase_count, total_spent FROM profiles
