-- uses: run_campaign, earlier_targets
WITH promo AS (
    SELECT *, 'PROMO-' || customer_id AS coupon_code, 'Olá, ' || name AS greeting,
           DATE '2025-03-15' - timezone('America/Sao_Paulo', registration_date::TIMESTAMPTZ)::DATE AS days_registered,
           days_registered >= 60 AS last_call
    FROM run_campaign),
afterwards AS (
    SELECT * FROM promo
    UNION ALL BY NAME
    SELECT * FROM earlier_targets ANTI JOIN promo USING (tenant_id, campaign_type))
SELECT tenant_id, campaign_type, customer_id, field,
       CASE WHEN field IN ('days_since_last_purchase', 'purchase_count', 'days_registered') THEN 'integer'
            WHEN field = 'total_spent' THEN 'decimal' WHEN field = 'last_call' THEN 'boolean' ELSE 'text' END AS kind,
       value
FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (name, phone, created_at, status, attempts))::VARCHAR FROM afterwards)
      ON COLUMNS(* EXCLUDE (tenant_id, campaign_type, customer_id)) INTO NAME field VALUE value)
