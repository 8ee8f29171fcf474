-- uses: targets, requested
SELECT * FROM targets SEMI JOIN requested USING (tenant_id, campaign_type)
