-- uses: customers, purchases
WITH draws AS (
    SELECT cnpj, campaign_type, customer_id, make_timestamp(epoch_us(drawn_at)) AS drawn,
           arg_min(held_out, draw_id) AS held_out
    FROM holdout_log GROUP BY ALL),
outcomes AS (
    SELECT d.*, count(sold_at) > 0 AS converted, (100 * coalesce(sum(amount), 0))::HUGEINT AS cents
    FROM draws d
    LEFT JOIN (SELECT cnpj, customer_id, min(cpf) AS cpf FROM customers GROUP BY ALL) c USING (cnpj, customer_id)
    LEFT JOIN purchases p ON p.cnpj = d.cnpj AND p.cpf = c.cpf
                         AND sold_at > drawn AND sold_at <= drawn + INTERVAL 168 HOUR
    WHERE drawn <= TIMESTAMP '2025-03-08 09:30:00'
    GROUP BY ALL),
arms AS (
    SELECT cnpj, campaign_type,
           count(*) FILTER (NOT held_out) AS n_messaged, count(*) FILTER (held_out) AS n_held_out,
           count(*) FILTER (converted AND NOT held_out) / nullif(n_messaged, 0) AS rate_messaged,
           count(*) FILTER (converted AND held_out) / nullif(n_held_out, 0) AS rate_held_out,
           sum(cents) FILTER (NOT held_out) * n_held_out - sum(cents) FILTER (held_out) * n_messaged AS excess
    FROM outcomes GROUP BY cnpj, campaign_type)
SELECT * EXCLUDE (excess), rate_messaged - rate_held_out AS lift,
       sqrt(rate_messaged * (1 - rate_messaged) / n_messaged + rate_held_out * (1 - rate_held_out) / n_held_out)
           AS std_error,
       ((sign(excess) * ((2 * abs(excess) + n_held_out) // (2 * n_held_out)))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
           AS extra_revenue
FROM arms
