-- uses: sends, purchases
WITH spells AS (
    SELECT cnpj, cpf, day AS last_day, lead(day) OVER (PARTITION BY cnpj, cpf ORDER BY day) AS return_day
    FROM (SELECT DISTINCT cnpj, cpf, day FROM purchases WHERE day <= DATE '2025-03-15')
)
SELECT *, (coalesce(return_day, DATE '2025-03-15') - last_day)::INT AS days_away,
       (SELECT count(*) FROM sends s
        WHERE s.cnpj = w.cnpj AND s.cpf = w.cpf AND campaign_type = 'reactivation'
          AND s.day > last_day AND s.day <= coalesce(return_day, DATE '2025-03-15')) AS n_sends
FROM spells w
WHERE days_away >= 90
