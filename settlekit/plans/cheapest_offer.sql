-- uses: offer_buy_box, product_fields
-- Cheapest offer per capture (ties to smaller position) and the page price premium over it.
WITH best AS (
  SELECT capture_id, seller AS best_seller, price AS best_price FROM offer_buy_box WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY price, pos) = 1
), n AS (SELECT capture_id, count(*) AS offers FROM offer_buy_box GROUP BY capture_id)
SELECT b.capture_id, b.best_seller, b.best_price, n.offers, f.price AS page_price,
       CAST(f.price - b.best_price AS DECIMAL(18,2)) AS premium
FROM best b JOIN n ON n.capture_id = b.capture_id JOIN product_fields f ON f.capture_id = b.capture_id
