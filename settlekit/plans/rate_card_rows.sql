-- One row per shipping rate card, zone and slab position, in the order the card's JSON lists them.
WITH cards AS (
  SELECT card_id, valid_from, valid_to, CAST(extra_2 AS JSON) AS j FROM rate_cards
  WHERE fee_type = 'shipping_fee' AND json_valid(extra_2) AND json_type(CAST(extra_2 AS JSON)) = 'OBJECT'
), zones AS (
  SELECT card_id, valid_from, valid_to, z.zone,
         map_values(CAST(j -> 'WEIGHT_SLAB' AS MAP(VARCHAR, VARCHAR))) AS labels,
         map_values(CAST(CASE z.zone WHEN 'LOCAL' THEN j -> 'LOCAL' WHEN 'ZONAL' THEN j -> 'ZONAL'
                                     ELSE j -> 'NATIONAL' END AS MAP(VARCHAR, VARCHAR))) AS rates
  FROM cards, (VALUES ('LOCAL'), ('ZONAL'), ('NATIONAL')) z(zone)
), pos AS (
  SELECT *, unnest(generate_series(1, least(len(labels), len(rates)))) AS i FROM zones
  WHERE labels IS NOT NULL AND rates IS NOT NULL
)
SELECT card_id, valid_from, valid_to, zone, CAST(i - 1 AS INTEGER) AS slab_pos,
       labels[i] AS slab_label, TRY_CAST(rates[i] AS INTEGER) AS rate
FROM pos
