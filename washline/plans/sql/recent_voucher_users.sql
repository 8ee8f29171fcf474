-- uses: profiles
SELECT cnpj, cpf FROM profiles WHERE recent_voucher
