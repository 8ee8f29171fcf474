-- uses: targets, earlier_targets
SELECT tenant_id, campaign_type, customer_id,
       CASE WHEN e.created_at IS NULL THEN 'added' WHEN t.created_at IS NULL THEN 'removed'
            WHEN e.name IS DISTINCT FROM t.name OR e.phone IS DISTINCT FROM t.phone THEN 'changed'
            ELSE 'same' END AS change,
       e.phone AS old_phone, t.phone AS new_phone, e.status AS old_status
FROM targets t FULL JOIN earlier_targets e USING (tenant_id, campaign_type, customer_id)
