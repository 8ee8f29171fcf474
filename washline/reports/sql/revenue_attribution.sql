-- uses: sends, purchases
SELECT cnpj, date_trunc('month', day)::DATE AS sale_month, coalesce(credited, '(none)') AS campaign_type,
       count(*) AS n_purchases, count(DISTINCT cpf) AS n_buyers, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, (SELECT first(campaign_type ORDER BY sent_at DESC, campaign_type) FROM sends s
                 WHERE s.cnpj = p.cnpj AND s.cpf = p.cpf
                   AND sent_at < sold_at AND sent_at >= sold_at - INTERVAL 168 HOUR) AS credited
      FROM purchases p)
GROUP BY ALL
