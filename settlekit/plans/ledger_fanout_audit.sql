-- Row multiplication of the ledger by channel and warehouse joins (joined by brute force).
WITH j AS (
  SELECT l.sales_id, l.tenant_id, l.sellerId, l.grand_total, count(*) AS fanout
  FROM ledger_sales l
  LEFT JOIN seller_channels c ON c.tenant_id = l.tenant_id AND c.store_id = l.sellerId
  LEFT JOIN channel_warehouses w ON w.store_id = l.sellerId
  GROUP BY l.sales_id, l.tenant_id, l.sellerId, l.grand_total
)
SELECT tenant_id, sellerId, count(*) AS ledger_rows, sum(fanout) AS joined_rows, sum(grand_total) AS true_total,
       sum(grand_total * fanout) AS inflated_total, max(fanout) AS max_fanout
FROM j GROUP BY ALL
