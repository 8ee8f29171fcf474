-- uses: sales
SELECT cnpj, outcome, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT cnpj, amount,
             CASE WHEN row_number() OVER (PARTITION BY cnpj, cpf, sold_at, amount, status, payment_type) > 1
                       THEN 'repeat'
                  WHEN sold_at IS NULL THEN 'no_time'
                  WHEN day > DATE '2025-03-15' THEN 'future'
                  WHEN cpf IS NULL OR cpf = '' THEN 'no_cpf'
                  WHEN NOT regexp_full_match(cpf, '[0-9]{11}') OR cpf = '00000000000' THEN 'bad_cpf'
                  WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' ELSE 'ok' END AS outcome
      FROM sales)
GROUP BY ALL
