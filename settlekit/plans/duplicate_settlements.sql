-- Order items settled more than once.
SELECT store_id, order_item_id, count(*) AS settlements, sum(shipping_fee) AS total_fee,
       min(settled_at) AS first_settled, max(settled_at) AS last_settled
FROM payment_records GROUP BY store_id, order_item_id HAVING count(*) >= 2
