-- uses: audience_backfill, accounts
SELECT *, n_requests = 0 AS missed
FROM (SELECT a.tenant_id, b.campaign_type, b.run_date, b.n_targets AS n_due,
             (SELECT count(*) FROM run_requests r
              WHERE r.tenant_id = a.tenant_id AND r.campaign_type IN ('all', b.campaign_type)
                AND timezone('America/Sao_Paulo', timezone('UTC', make_timestamp(epoch_us(r.requested_at))))::DATE
                    = b.run_date) AS n_requests
      FROM audience_backfill b JOIN accounts a ON a.cnpj = b.cnpj)
