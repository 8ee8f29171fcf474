-- uses: sales
SELECT * EXCLUDE (wall_time, day)
FROM sales WHERE status = 'SUCESSO' AND payment_type = 'VOUCHER' AND day >= DATE '2025-02-13'
