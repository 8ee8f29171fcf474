-- uses: customers, purchases, history, campaigns
-- Sixty days leave room for a first send and at most one more after its cooldown.
WITH dates AS (
    SELECT list(DATE '2025-03-15' + range::INT) AS send_dates FROM range(60)
), seen AS (
    SELECT send_date, cnpj, cpf, send_date - max(day) AS idle,
           count(*) FILTER (day BETWEEN DATE '2024-12-01' AND send_date) AS bought,
           count(*) FILTER (payment_type = 'VOUCHER' AND day >= send_date - 30) AS vouchers
    FROM (SELECT *, unnest((SELECT send_dates FROM dates)) AS send_date FROM purchases)
    GROUP BY send_date, cnpj, cpf
), due AS (
    SELECT c.send_date, c.cnpj, k.campaign_type, c.customer_id, k.cooldown,
           min(c.send_date) OVER (PARTITION BY c.cnpj, k.campaign_type, c.customer_id) AS first_date
    FROM (SELECT *, unnest((SELECT send_dates FROM dates)) AS send_date FROM customers) c
    LEFT JOIN seen s ON s.send_date = c.send_date AND s.cnpj = c.cnpj AND s.cpf = c.cpf
    JOIN campaigns k ON CASE k.campaign_type
                            WHEN 'birthday' THEN strftime(c.birth_ts, '%m-%d') = strftime(c.send_date, '%m-%d')
                            WHEN 'welcome' THEN c.registration_day = c.send_date - 1
                            WHEN 'reactivation' THEN s.idle >= 90 AND s.vouchers = 0
                            WHEN 'loyalty' THEN s.bought >= 5 AND s.vouchers = 0 END
    WHERE c.id IS NOT NULL AND c.reachable
      AND NOT EXISTS (SELECT 1 FROM history h
                      WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id AND h.campaign_type = k.campaign_type
                        AND (k.cooldown IS NULL OR h.day >= c.send_date - k.cooldown))
)
SELECT first_date AS send_date, cnpj, campaign_type, customer_id FROM due
UNION
SELECT min(send_date), cnpj, campaign_type, customer_id FROM due WHERE send_date - first_date > cooldown GROUP BY ALL
