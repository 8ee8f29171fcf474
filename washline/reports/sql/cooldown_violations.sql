-- uses: sends, campaigns
SELECT cnpj, campaign_type, customer_id, sent_at, lag(sent_at) OVER in_order AS previous_sent_at,
       (day - lag(day) OVER in_order)::INT AS days_apart
FROM sends JOIN campaigns USING (campaign_type)
WINDOW in_order AS (PARTITION BY cnpj, campaign_type, customer_id ORDER BY sent_at)
QUALIFY previous_sent_at IS NOT NULL AND (cooldown IS NULL OR days_apart <= cooldown)
