-- uses: rate_card_rows
-- Cumulative slab fee before tier at every half kilogram to 20 kg, per zone (amazon) and per card and zone (flipkart).
WITH w AS (SELECT i / 2.0 AS weight FROM range(1, 41) t(i)),
az AS (SELECT * FROM (VALUES ('Local', 38, 16, 13, 10), ('Zonal', 48, 21, 18, 11), ('National', 69, 26, 24, 17)) r(zone, l0, l1, l2, l3)),
slabs AS (
  SELECT card_id, CASE zone WHEN 'LOCAL' THEN 'Local' WHEN 'ZONAL' THEN 'Zonal' ELSE 'National' END AS zone,
         list(slab_label ORDER BY slab_pos) AS labels, list(rate ORDER BY slab_pos) AS rates
  FROM rate_card_rows GROUP BY card_id, zone
)
SELECT 'amazon' AS marketplace, CAST(NULL AS BIGINT) AS card_id, zone, weight,
       CAST(l0 + CASE WHEN weight > 0.5 THEN l1 ELSE 0 END + CASE WHEN weight > 1 THEN 4 * l2 ELSE 0 END
            + CASE WHEN weight > 5 THEN l3 * ceil(weight - 5) ELSE 0 END AS DOUBLE) AS fee
FROM az, w
UNION ALL
SELECT 'flipkart', card_id, zone, weight,
  CASE WHEN NOT list_contains(labels, CASE WHEN weight <= 0.5 THEN '0.0-0.5' WHEN weight <= 1.0 THEN '0.5-1.0'
         WHEN weight <= 1.5 THEN '1.0-1.5' WHEN weight <= 2.0 THEN '1.5-2.0' WHEN weight <= 3.0 THEN '2.0-3.0'
         WHEN weight <= 12.0 THEN '3.0-12.0' ELSE '>12.0' END) THEN NULL
  ELSE rates[1] + CASE WHEN weight > 0.5 THEN rates[2] ELSE 0 END + CASE WHEN weight > 1 THEN rates[3] ELSE 0 END
     + CASE WHEN weight > 1.5 THEN rates[4] ELSE 0 END + CASE WHEN weight > 2 AND weight <= 3 THEN rates[5] ELSE 0 END
     + CASE WHEN weight > 3 THEN 2 * rates[5] ELSE 0 END + CASE WHEN weight > 3 THEN rates[6] * least(weight - 3, 9) ELSE 0 END
     + CASE WHEN weight > 12 THEN 2 * rates[7] * (weight - 12) ELSE 0 END END
FROM slabs, w
