-- Every submission with the omitted listing time defaulted to the load time.
SELECT *, TIMESTAMP '2025-07-01 00:00:00' AS listing_at FROM listing_submissions
