-- uses: earlier_targets, sends, dead_phones, last_message
WITH judged AS (
    SELECT e.tenant_id, e.campaign_type, e.customer_id, e.phone, t.cnpj,
           CASE WHEN coalesce(t.cnpj, '') = '' THEN 'no_business'
                WHEN EXISTS (SELECT 1 FROM sends s
                             WHERE s.cnpj = t.cnpj AND s.customer_id = e.customer_id
                               AND s.campaign_type = e.campaign_type AND s.sent_at >= e.created_at) THEN 'messaged'
                WHEN e.created_at < TIMESTAMP '2025-03-14 03:00:00' THEN 'expired'
                WHEN EXISTS (SELECT 1 FROM last_message m
                             WHERE m.cnpj = t.cnpj AND m.customer_id = e.customer_id
                               AND m.campaign_type = e.campaign_type AND m.blocked) THEN 'cooldown'
                WHEN EXISTS (SELECT 1 FROM dead_phones d WHERE d.cnpj = t.cnpj AND d.phone = e.phone) THEN 'dead_phone'
           END AS refusal,
           (SELECT count(*) FROM sends s
            WHERE s.cnpj = t.cnpj AND s.customer_id = e.customer_id AND s.day >= DATE '2025-03-09') AS n_sends,
           coalesce(list_position(['birthday', 'welcome', 'reactivation', 'loyalty'], e.campaign_type), 5) AS priority
    FROM earlier_targets e LEFT JOIN tenants t ON t.tenant_id = e.tenant_id
    WHERE e.status = 'pending'),
fit AS (SELECT * FROM judged WHERE refusal IS NULL)
SELECT tenant_id, campaign_type, customer_id, phone,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN EXISTS (SELECT 1 FROM fit f WHERE f.cnpj = j.cnpj AND f.customer_id = j.customer_id
                           AND f.campaign_type = j.campaign_type AND f.tenant_id < j.tenant_id) THEN 'duplicate'
            WHEN n_sends + (SELECT count(DISTINCT f.campaign_type) FROM fit f
                            WHERE f.cnpj = j.cnpj AND f.customer_id = j.customer_id
                              AND (f.priority, f.campaign_type) < (j.priority, j.campaign_type)) >= 2 THEN 'capped'
            ELSE 'send' END AS verdict
FROM judged j
