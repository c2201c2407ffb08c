WITH homes AS (SELECT property_id, translate(upper(rtrim(city, ' ')), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS city_key,
                      lower(rtrim(property_type, ' ')) AS kind, sqft, lower(rtrim(status, ' ')) AS status FROM properties),
     sold AS (SELECT property_id, sold_price, sold_at FROM sold_listings
              QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY sold_at DESC, sale_id DESC) = 1)
SELECT a.property_id,
       row_number() OVER (PARTITION BY a.property_id ORDER BY abs(a.sqft - h.sqft), s.sold_at DESC, h.property_id) AS position,
       h.property_id AS comparable_id, abs(a.sqft - h.sqft) AS sqft_difference, s.sold_price, s.sold_at
FROM homes a JOIN homes h ON a.city_key = h.city_key AND a.kind = h.kind AND a.property_id <> h.property_id
JOIN sold s ON s.property_id = h.property_id
WHERE a.status = 'active' QUALIFY position <= 5
