-- Status and type values outside their lists, in listings and the new listing batch.
WITH s AS (SELECT DISTINCT ON (seq) * FROM listing_submissions),
     v AS (
  SELECT 'properties' AS source, property_id AS row_id, 'status' AS column_name, status AS bad_value
  FROM properties WHERE status IS NOT NULL AND lower(rtrim(status)) NOT IN ('active', 'sold', 'pending')
  UNION ALL
  SELECT 'properties', property_id, 'property_type', property_type FROM properties
  WHERE property_type IS NOT NULL
    AND lower(rtrim(property_type)) NOT IN ('condo', 'house', 'apartment', 'townhouse', 'land')
  UNION ALL
  SELECT 'listing_submissions', seq, 'status', status FROM s
  WHERE status IS NOT NULL AND lower(rtrim(status)) NOT IN ('active', 'sold', 'pending')
  UNION ALL
  SELECT 'listing_submissions', seq, 'property_type', property_type FROM s
  WHERE property_type IS NOT NULL
    AND lower(rtrim(property_type)) NOT IN ('condo', 'house', 'apartment', 'townhouse', 'land'))
SELECT source, row_id, column_name, min(bad_value) AS bad_value FROM v GROUP BY 1, 2, 3
