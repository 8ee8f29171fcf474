-- uses: customers, profiles, history
WITH thresholds AS (
    SELECT *, 'reactivation' AS campaign_type, unnest([30, 60, 90, 120, 180]) AS threshold FROM customers
    UNION ALL SELECT *, 'loyalty', unnest([3, 5, 8, 12, 20]) FROM customers
), tried AS (
    SELECT c.cnpj, c.id, campaign_type, threshold, cooldown_days,
           reachable AND NOT recent_voucher
           AND if(campaign_type = 'loyalty', purchase_count, days_since_last_purchase) >= threshold
           AND NOT EXISTS (SELECT 1 FROM history h
                           WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id AND h.campaign_type = c.campaign_type
                             AND h.day >= DATE '2025-03-15' - c.cooldown_days) AS is_selected
    FROM (SELECT *, unnest([15, 30, 60]) AS cooldown_days FROM thresholds) c
    LEFT JOIN profiles p ON p.cnpj = c.cnpj AND p.cpf = c.cpf
)
SELECT cnpj, campaign_type, threshold, cooldown_days, count(DISTINCT id) FILTER (is_selected) AS n_targets
FROM tried
GROUP BY ALL
