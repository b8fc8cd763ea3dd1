-- The last day reported on.
SELECT DATE '2024-03-24' AS as_of
