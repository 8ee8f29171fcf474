-- uses: customers, sales, history
SELECT table_name, cnpj, count(*) AS n_rows, count(*) - count(ts) AS n_untimed, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT 'shop_customers' AS table_name, cnpj, registered_ts AS ts FROM customers
      UNION ALL SELECT 'shop_sales', cnpj, sold_at FROM sales
      UNION ALL SELECT 'message_history', cnpj, sent_at FROM history)
GROUP BY ALL
