-- Channel types per tenant with store and enabled counts.
SELECT tenant_id, channel_type, count(DISTINCT store_id) AS stores, count(*) FILTER (WHERE active = 0) AS enabled
FROM seller_channels GROUP BY ALL
