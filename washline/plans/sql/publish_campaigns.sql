-- uses: campaigns, selected, targets, earlier_targets
SELECT tenant_id, cnpj, campaign_type, error IS NULL AS success, error,
       if(error IS NULL, n_found, 0) AS n_found, n_targets, if(n_targets > 0, n_stored, 0) AS n_replaced
FROM (SELECT a.*,
             CASE WHEN tenant_id = '' THEN 'missing_id' WHEN coalesce(cnpj, '') = '' THEN 'no_cnpj' END AS error,
             (SELECT count(customer_id) FROM selected s
              WHERE s.cnpj = a.cnpj AND s.campaign_type = a.campaign_type) AS n_found,
             (SELECT count(*) FROM targets t
              WHERE t.tenant_id = a.tenant_id AND t.campaign_type = a.campaign_type) AS n_targets,
             (SELECT count(*) FROM earlier_targets e
              WHERE e.tenant_id = a.tenant_id AND e.campaign_type = a.campaign_type) AS n_stored
      FROM (SELECT *, unnest((SELECT list(campaign_type) FROM campaigns)) AS campaign_type FROM tenants) a)
