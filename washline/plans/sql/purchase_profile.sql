-- uses: profiles
SELECT * EXCLUDE (last_voucher_ts) FROM profiles
