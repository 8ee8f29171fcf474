-- uses: purchases
WITH weekdays AS (
    SELECT cnpj, cpf, sum(n)::BIGINT AS n_days, first(weekday ORDER BY n DESC, weekday)::INT AS best_weekday
    FROM (SELECT cnpj, cpf, isodow(day) AS weekday, count(DISTINCT day) AS n FROM purchases GROUP BY ALL)
    GROUP BY ALL
), hours AS (
    SELECT cnpj, cpf, first(hour ORDER BY n DESC, hour)::INT AS best_hour
    FROM (SELECT cnpj, cpf, hour(wall_time) AS hour, count(DISTINCT day) AS n FROM purchases GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM weekdays JOIN hours USING (cnpj, cpf)
