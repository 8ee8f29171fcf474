-- Today's targets once the feed's messages are in the history too.
-- uses: targets, accounts, campaigns, recorded
SELECT t.*
FROM targets t JOIN accounts a USING (tenant_id) JOIN campaigns k USING (campaign_type)
WHERE NOT EXISTS (SELECT 1 FROM recorded r
                  WHERE r.cnpj = a.cnpj AND r.campaign_type = t.campaign_type AND r.customer_id = t.customer_id
                    AND (k.cooldown IS NULL OR timezone('America/Sao_Paulo', timezone('UTC', r.sent_at))::DATE
                                               >= DATE '2025-03-15' - k.cooldown))
