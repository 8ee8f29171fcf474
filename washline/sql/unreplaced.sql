-- The stored targets of snapshots that get no target today.
-- uses: earlier_targets, targets
SELECT * FROM earlier_targets e
WHERE NOT EXISTS (SELECT 1 FROM targets t WHERE t.tenant_id = e.tenant_id AND t.campaign_type = e.campaign_type)
