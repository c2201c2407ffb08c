SELECT translate(upper(rtrim(p.city, ' ')), 'ÄÖÕÜŠŽ', 'AOOUSZ') AS city_key, CAST(m.month_start AS DATE) AS month_start,
       count(*) AS listing_count,
       median(CAST(coalesce((SELECT arg_max(a.price, (a.changed_at, a.change_id)) FROM asking_prices a
                             WHERE a.property_id = p.property_id AND a.changed_at <= m.month_start), p.price) AS DOUBLE)) AS median_price
FROM properties p
JOIN (SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS month_start) m
  ON p.listing_at <= m.month_start
WHERE NOT EXISTS (SELECT 1 FROM sold_listings s WHERE s.property_id = p.property_id AND s.sold_at BETWEEN p.listing_at AND m.month_start)
GROUP BY 1, 2
