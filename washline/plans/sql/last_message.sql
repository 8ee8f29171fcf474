-- uses: history, campaigns
SELECT cnpj, campaign_type, customer_id, max(sent_at) AS last_message_sent, max(day) + cooldown + 1 AS free_from,
       campaign_type = 'welcome' OR coalesce(free_from > DATE '2025-03-15', false) AS blocked
FROM history JOIN campaigns USING (campaign_type)
WHERE customer_id IS NOT NULL
GROUP BY cnpj, campaign_type, customer_id, cooldown
