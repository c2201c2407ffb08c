-- The stored listings, unchanged.
SELECT * FROM properties
