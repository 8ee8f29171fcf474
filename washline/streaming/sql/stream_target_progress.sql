-- uses: earlier_targets, deliveries
SELECT t.tenant_id, t.campaign_type, t.customer_id,
       if(count(event_id) = 0, t.status, first(e.status ORDER BY changed_at DESC, event_id DESC)) AS status,
       (coalesce(t.attempts, 0) + count(*) FILTER (op = 'create'))::INT AS attempts, max(changed_at) AS last_event_at
FROM earlier_targets t
LEFT JOIN tenants a ON a.tenant_id = t.tenant_id
LEFT JOIN (SELECT DISTINCT * FROM deliveries WHERE outcome = 'recorded') e
       ON e.cnpj = a.cnpj AND e.campaign_type = t.campaign_type AND e.customer_id = t.customer_id
      AND e.changed_at >= t.created_at
GROUP BY t.tenant_id, t.campaign_type, t.customer_id, t.status, t.attempts
