-- uses: targets, earlier_targets, unreplaced
SELECT t.* EXCLUDE (created_at, status, attempts), e.created_at, e.status, e.attempts
FROM targets t JOIN earlier_targets e USING (tenant_id, campaign_type, customer_id)
UNION ALL BY NAME
SELECT * FROM targets ANTI JOIN earlier_targets USING (tenant_id, campaign_type, customer_id)
UNION ALL BY NAME
SELECT * FROM unreplaced
