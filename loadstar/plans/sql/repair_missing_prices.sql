-- Order lines without a price, with the price their product had on the order date.
WITH
SQL__SPLIT_TABLES
,
SQL__CASCADE_TABLES
, prices AS (
SQL_PRODUCT_PRICE_HISTORY
), priced AS (SELECT i.*, coalesce(
     (SELECT arg_max(p.unit_price, p.valid_from) FROM prices p WHERE p.product_id = i.product_id AND p.valid_from <= i.order_date),
     (SELECT arg_min(p.unit_price, p.valid_from) FROM prices p WHERE p.product_id = i.product_id AND i.order_date IS NOT NULL)) AS price
   FROM j_order_items i WHERE i.unit_price IS NULL)
SELECT order_item_id, order_id, order_date, product_id, quantity, price AS unit_price, line_total,
       price IS NOT NULL AND reasons = ['not_null:unit_price'] AS loadable
FROM priced
