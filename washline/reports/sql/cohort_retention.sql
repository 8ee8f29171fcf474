-- uses: purchases
WITH members AS (
    SELECT cnpj, cpf, date_trunc('month', min(day))::DATE AS cohort_month FROM purchases GROUP BY cnpj, cpf
), sizes AS (
    SELECT cnpj, cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT cnpj, cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, count(DISTINCT cpf) AS n_buyers,
       cohort_size, n_buyers / cohort_size AS retention, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM purchases JOIN members USING (cnpj, cpf) JOIN sizes USING (cnpj, cohort_month)
GROUP BY cnpj, cohort_month, months_since, cohort_size
