-- uses: purchases
SELECT *,
       (1 + 5 * (rank() OVER (business ORDER BY recency_days DESC) - 1) // count(*) OVER business)::INT AS r_score,
       (1 + 5 * (rank() OVER (business ORDER BY purchase_count) - 1) // count(*) OVER business)::INT AS f_score,
       (1 + 5 * (rank() OVER (business ORDER BY total_spent) - 1) // count(*) OVER business)::INT AS m_score
FROM (SELECT cnpj, cpf, (DATE '2025-03-15' - max(day))::INT AS recency_days, count(*) AS purchase_count,
             coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spent
      FROM purchases WHERE day <= DATE '2025-03-15' GROUP BY cnpj, cpf)
WINDOW business AS (PARTITION BY cnpj)
