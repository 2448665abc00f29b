-- Catalog codes through prefix d, prefix S, lower, suffix *, suffix K.
SELECT product_id, lower('S' || 'd' || code) || '*' || 'K' AS piped FROM catalog_products
