-- Buyer names that use the same address, each name with itself included.
SELECT DISTINCT a.name, b.name AS other
FROM (SELECT DISTINCT name, address_1 FROM buyer_rows) a
JOIN (SELECT DISTINCT name, address_1 FROM buyer_rows) b USING (address_1)
WHERE address_1 <> '' AND a.name <> '' AND b.name <> ''
