-- Delivered items settled and fees charged per store and month.
WITH l AS (SELECT l.*, strftime(sale_date, '%Y_%m') AS month_key FROM ledger_sales l WHERE sale_status = 'Delivered'),
m AS (
  SELECT l.sales_id, l.tenant_id, l.sellerId, l.month_key, count(p.payment_id) AS n, sum(p.shipping_fee) AS fee
  FROM l LEFT JOIN payment_records p ON p.store_id = l.sellerId AND p.order_item_id = l.order_item_id
  GROUP BY l.sales_id, l.tenant_id, l.sellerId, l.month_key
)
SELECT tenant_id, sellerId, month_key, count(*) AS delivered, count(*) FILTER (WHERE n > 0) AS settled,
       count(*) FILTER (WHERE n > 0) / count(*) AS settle_rate, sum(fee) AS fees
FROM m GROUP BY ALL
