-- uses: sends, purchases
SELECT cnpj, campaign_type, date_trunc('month', day)::DATE AS send_month, count(*) AS n_sends,
       count(*) FILTER (bought > 0) AS n_converted, count(*) FILTER (vouchers > 0) AS n_voucher,
       n_converted / n_sends AS conversion_rate
FROM (SELECT s.cnpj, campaign_type, customer_id, sent_at, s.day, count(sold_at) AS bought,
             count(*) FILTER (payment_type = 'VOUCHER') AS vouchers
      FROM sends s
      LEFT JOIN purchases p ON p.cnpj = s.cnpj AND p.cpf = s.cpf
                           AND sold_at > sent_at AND sold_at <= sent_at + INTERVAL 168 HOUR
      GROUP BY ALL)
GROUP BY cnpj, campaign_type, send_month
