-- uses: customers, purchases, history, campaigns
WITH runs AS (
    SELECT DATE '2025-02-14' + range::INT AS run_date, run_date + INTERVAL 570 MINUTE AS run_at FROM range(30)
), seen AS (
    SELECT run_date, cnpj, cpf, run_date - max(day) AS idle,
           count(*) FILTER (day BETWEEN DATE '2024-12-01' AND run_date) AS bought,
           count(*) FILTER (payment_type = 'VOUCHER' AND day >= run_date - 30) AS vouchers
    FROM purchases JOIN runs ON sold_at < run_at
    GROUP BY run_date, cnpj, cpf
)
SELECT r.run_date, c.cnpj, k.campaign_type, count(DISTINCT c.id) AS n_targets
FROM customers c
JOIN runs r ON coalesce(c.registered_ts < r.run_at, true)
LEFT JOIN seen s ON s.run_date = r.run_date AND s.cnpj = c.cnpj AND s.cpf = c.cpf
JOIN campaigns k ON CASE k.campaign_type
                        WHEN 'birthday' THEN strftime(c.birth_ts, '%m-%d') = strftime(r.run_date, '%m-%d')
                        WHEN 'welcome' THEN c.registration_day = r.run_date - 1
                        WHEN 'reactivation' THEN s.idle >= 90 AND s.vouchers = 0
                        WHEN 'loyalty' THEN s.bought >= 5 AND s.vouchers = 0 END
WHERE c.id IS NOT NULL AND c.reachable
  AND NOT EXISTS (SELECT 1 FROM history h
                  WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id AND h.campaign_type = k.campaign_type
                    AND coalesce(h.sent_at < r.run_at, true)
                    AND (k.cooldown IS NULL OR h.day >= r.run_date - k.cooldown))
GROUP BY ALL
