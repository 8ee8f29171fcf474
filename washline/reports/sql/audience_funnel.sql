-- uses: customers, campaigns, candidates
SELECT cnpj, campaign_type, n_rows, count(c.reachable) AS n_rule,
       count(customer_id) FILTER (reachable) AS n_reachable,
       count(customer_id) FILTER (reachable AND NOT blocked) AS n_unblocked,
       count(customer_id) FILTER (reachable AND NOT blocked AND NOT recent_voucher) AS n_selected,
       count(DISTINCT customer_id) FILTER (reachable AND NOT blocked AND NOT recent_voucher) AS n_targets
FROM (SELECT *, unnest((SELECT list(campaign_type) FROM campaigns)) AS campaign_type
      FROM (SELECT cnpj, count(*) AS n_rows FROM customers GROUP BY cnpj))
LEFT JOIN candidates c USING (cnpj, campaign_type)
GROUP BY ALL
