-- uses: accounts, campaigns, selected
SELECT tenant_id, cnpj, campaign_type, count(customer_id) AS n_found, count(DISTINCT customer_id) AS n_targets
FROM (SELECT *, unnest((SELECT list(campaign_type) FROM campaigns)) AS campaign_type FROM accounts)
LEFT JOIN selected USING (cnpj, campaign_type)
GROUP BY ALL
