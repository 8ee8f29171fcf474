-- uses: sends
SELECT cnpj, customer_id, count(*) AS n_sends, count(DISTINCT campaign_type) AS n_campaigns,
       max(in_week) AS peak_sends, first(day ORDER BY in_week DESC, day) AS peak_day
FROM (SELECT *, (SELECT count(*) FROM sends o
                 WHERE o.cnpj = s.cnpj AND o.customer_id = s.customer_id
                   AND o.day BETWEEN s.day - 6 AND s.day) AS in_week
      FROM sends s)
GROUP BY cnpj, customer_id
