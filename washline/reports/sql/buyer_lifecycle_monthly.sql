-- uses: purchases
WITH month_ends AS (
    SELECT cnpj, month::DATE AS month_start, last_day(month) AS month_end
    FROM (SELECT cnpj, unnest(generate_series(date_trunc('month', min(day))::TIMESTAMP, TIMESTAMP '2025-02-01',
                                              INTERVAL 1 MONTH)) AS month
          FROM purchases GROUP BY cnpj)
), states AS (
    SELECT m.cnpj, month_end,
           CASE WHEN min(day) >= month_start THEN 'new' WHEN month_end - max(day) >= 90 THEN 'lapsed'
                WHEN month_start - 1 - max(day) FILTER (day < month_start) >= 90 THEN 'returned'
                ELSE 'active' END AS state
    FROM month_ends m JOIN purchases p ON p.cnpj = m.cnpj AND day <= month_end
    GROUP BY m.cnpj, cpf, month_start, month_end
)
SELECT cnpj, month_end, count(*) FILTER (state = 'new') AS n_new, count(*) FILTER (state = 'active') AS n_active,
       count(*) FILTER (state = 'returned') AS n_returned, count(*) FILTER (state = 'lapsed') AS n_lapsed
FROM states
GROUP BY ALL
