-- uses: candidates, messages, history, campaigns
WITH marked AS (
    SELECT h.*, coalesce(m.outcome = 'failed', false) AS failed,
           k.cooldown IS NULL OR h.day >= DATE '2025-03-15' - k.cooldown AS blocks
    FROM history h JOIN campaigns k USING (campaign_type) LEFT JOIN messages m USING (cnpj, campaign_type, message_id)
)
SELECT cnpj, campaign_type, customer_id, dialled AS phone,
       (SELECT count(DISTINCT message_id) FROM marked h
        WHERE h.cnpj = c.cnpj AND h.campaign_type = c.campaign_type AND h.customer_id = c.customer_id
          AND failed) AS n_failed
FROM candidates c
WHERE reachable AND NOT recent_voucher AND blocked
  AND NOT EXISTS (SELECT 1 FROM marked h
                  WHERE h.cnpj = c.cnpj AND h.campaign_type = c.campaign_type AND h.customer_id = c.customer_id
                    AND blocks AND NOT failed)
QUALIFY row_number() OVER (
    PARTITION BY cnpj, campaign_type, customer_id ORDER BY purchase_count, name NULLS FIRST, dialled) = 1
