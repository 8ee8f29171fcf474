-- uses: sends, purchases
SELECT s.cnpj, campaign_type, customer_id, sent_at, (s.day - max(p.day))::INT AS days_idle,
       count(*) FILTER (p.day >= DATE '2024-12-01') AS purchase_count,
       CASE WHEN s.cpf IS NULL THEN 'no_buyer'
            WHEN if(campaign_type = 'loyalty', purchase_count >= 5, days_idle >= 90) THEN 'due'
            ELSE 'not_due' END AS verdict
FROM sends s LEFT JOIN purchases p ON p.cnpj = s.cnpj AND p.cpf = s.cpf AND p.sold_at < s.sent_at
WHERE campaign_type IN ('reactivation', 'loyalty')
GROUP BY s.cnpj, campaign_type, customer_id, sent_at, s.day, s.cpf
