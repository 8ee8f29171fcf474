-- uses: earlier_targets, requested
SELECT * FROM earlier_targets ANTI JOIN requested USING (tenant_id, campaign_type)
