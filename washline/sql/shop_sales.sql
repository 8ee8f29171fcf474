-- Stands in for the table of that name in the terms after it: the sales at the machines and those by app.
-- uses: stream_app_sales
SELECT * REPLACE (make_timestamp(epoch_us(sold_at)) AS sold_at) FROM shop_sales
UNION ALL BY NAME
SELECT * EXCLUDE (sale_id, received_at) FROM stream_app_sales
