-- uses: targets, campaigns
SELECT tenant_id, phone, campaign_type, customer_id, name,
       count(*) OVER (PARTITION BY tenant_id, phone) - 1 AS n_dropped
FROM targets JOIN campaigns USING (campaign_type)
QUALIFY row_number() OVER (PARTITION BY tenant_id, phone ORDER BY priority, customer_id) = 1
