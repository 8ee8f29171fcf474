-- uses: purchases
WITH waits AS (
    SELECT cnpj, lead(day) OVER (PARTITION BY cnpj, cpf ORDER BY day) AS next_day,
           (coalesce(next_day, DATE '2025-03-15') - day)::INT AS idle_days
    FROM (SELECT DISTINCT cnpj, cpf, day FROM purchases WHERE day <= DATE '2025-03-15')
), steps AS (
    SELECT cnpj, idle_days,
           (SELECT count(*) FROM waits o WHERE o.cnpj = r.cnpj AND o.idle_days >= r.idle_days) AS n_at_risk, n_returned
    FROM (SELECT cnpj, idle_days, count(*) AS n_returned FROM waits WHERE next_day IS NOT NULL GROUP BY ALL) r
)
SELECT *, product(1 - n_returned / n_at_risk) OVER (PARTITION BY cnpj ORDER BY idle_days) AS still_away FROM steps
