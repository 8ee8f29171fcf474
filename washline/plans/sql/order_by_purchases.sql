-- uses: targets
SELECT tenant_id, customer_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY purchase_count DESC, customer_id) AS send_order,
       purchase_count, total_spent
FROM targets WHERE campaign_type = 'loyalty'
