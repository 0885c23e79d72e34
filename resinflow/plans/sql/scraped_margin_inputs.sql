-- One numeric scraped price per day and margin-input code (DuckDB).
WITH d AS (SELECT DISTINCT dt, po_code, prod_price FROM scraped_prices WHERE po_code IS NOT NULL),
v AS (SELECT dt, po_code, try_cast(regexp_replace(prod_price, '^\s+|\s+$', '', 'g') AS DOUBLE) AS x FROM d)
SELECT dt, po_code, CASE WHEN isfinite(x) THEN x END AS price FROM v
