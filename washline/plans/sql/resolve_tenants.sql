SELECT request_id, tenant_id, campaign_type, if(outcome = 'ok', cnpj, NULL) AS cnpj, outcome
FROM (SELECT r.*, t.cnpj,
             CASE WHEN r.tenant_id IS NULL OR r.tenant_id = '' THEN 'missing_id'
                  WHEN t.tenant_id IS NULL THEN 'no_config'
                  WHEN t.cnpj IS NULL OR t.cnpj = '' THEN 'no_cnpj' ELSE 'ok' END AS outcome
      FROM run_requests r LEFT JOIN tenants t ON t.tenant_id = r.tenant_id)
