-- Sales with a zone-less UTC time, their local wall time and their business day.
SELECT *, wall_time::DATE AS day
FROM (SELECT *, timezone('America/Sao_Paulo', timezone('UTC', sold_at)) AS wall_time
      FROM (SELECT * REPLACE (make_timestamp(epoch_us(sold_at)) AS sold_at) FROM shop_sales))
