-- One row per buyer: recency, loyalty-period totals and voucher use.
-- uses: purchases
SELECT cnpj, cpf,
       max(sold_at) AS last_purchase_ts,
       DATE '2025-03-15' - max(day) AS days_since_last_purchase,
       count(*) FILTER (in_period) AS purchase_count,
       (sum(amount) FILTER (in_period))::DECIMAL(28, 2) AS total_spent,
       max(sold_at) FILTER (in_period) AS period_last_ts,
       max(sold_at) FILTER (payment_type = 'VOUCHER') AS last_voucher_ts,
       count(*) FILTER (payment_type = 'VOUCHER' AND day >= DATE '2025-02-13') > 0 AS recent_voucher
FROM purchases
GROUP BY cnpj, cpf
