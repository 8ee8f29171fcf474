-- uses: targets, unreplaced, accounts, campaigns
SELECT * FROM targets
UNION ALL BY NAME
SELECT * FROM unreplaced
WHERE tenant_id NOT IN (SELECT tenant_id FROM accounts) OR campaign_type NOT IN (SELECT campaign_type FROM campaigns)
