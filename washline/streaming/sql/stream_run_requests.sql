-- uses: targets, earlier_targets
WITH served AS (
    SELECT * FROM targets t
    WHERE EXISTS (SELECT 1 FROM run_requests r
                  WHERE r.tenant_id = t.tenant_id AND r.campaign_type IN ('all', t.campaign_type)))
SELECT * FROM served
UNION ALL BY NAME
SELECT * FROM earlier_targets ANTI JOIN served USING (tenant_id, campaign_type)
