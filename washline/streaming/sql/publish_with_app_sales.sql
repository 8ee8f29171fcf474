-- uses: shop_sales, targets
SELECT * FROM targets
