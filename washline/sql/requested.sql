-- The snapshots that today's valid requests name.
-- uses: accounts, campaigns
SELECT DISTINCT r.tenant_id, k.campaign_type
FROM run_requests r
JOIN accounts a ON a.tenant_id = r.tenant_id
JOIN campaigns k ON r.campaign_type IN ('all', k.campaign_type)
WHERE timezone('America/Sao_Paulo', timezone('UTC', make_timestamp(epoch_us(requested_at))))::DATE = DATE '2025-03-15'
