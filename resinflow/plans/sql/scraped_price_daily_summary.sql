-- Per day and product: valid price range, factories and quotes (DuckDB).
WITH d AS (SELECT DISTINCT * FROM scraped_prices),
t AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(prod_price, '^\s+|\s+$', '', 'g'), '^约', ''),
                           '^\s+|\s+$', '', 'g') AS pt
  FROM d),
p AS (
  SELECT *,
         try_cast(trim(CASE WHEN strpos(pt, '-') > 0 THEN split_part(pt, '-', 1) ELSE pt END) AS DOUBLE) AS lo,
         try_cast(trim(CASE WHEN strpos(pt, '-') > 0 THEN substr(pt, strpos(pt, '-') + 1) ELSE pt END) AS DOUBLE) AS hi
  FROM t)
SELECT dt, prod_name, min(lo) AS min_low, max(hi) AS max_high,
       count(DISTINCT prod_factory) AS n_factories, count(*) AS n_quotes
FROM p WHERE isfinite(lo) AND isfinite(hi) AND lo <= hi
GROUP BY dt, prod_name
