-- uses: targets
SELECT tenant_id, combination AS campaigns, n_campaigns, count(*) AS n_customers
FROM (SELECT tenant_id, string_agg(campaign_type, '+' ORDER BY campaign_type) AS combination,
             count(*)::INT AS n_campaigns
      FROM targets GROUP BY tenant_id, customer_id)
GROUP BY ALL
