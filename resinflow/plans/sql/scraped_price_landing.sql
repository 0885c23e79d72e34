-- Distinct scraped quotes with numeric low and high prices (DuckDB).
WITH d AS (SELECT DISTINCT * FROM scraped_prices),
t AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(prod_price, '^\s+|\s+$', '', 'g'), '^约', ''),
                           '^\s+|\s+$', '', 'g') AS pt
  FROM d),
p AS (
  SELECT *,
         try_cast(trim(CASE WHEN strpos(pt, '-') > 0 THEN split_part(pt, '-', 1) ELSE pt END) AS DOUBLE) AS lo,
         try_cast(trim(CASE WHEN strpos(pt, '-') > 0 THEN substr(pt, strpos(pt, '-') + 1) ELSE pt END) AS DOUBLE) AS hi
  FROM t),
q AS (
  SELECT *, coalesce(isfinite(lo) AND isfinite(hi) AND lo <= hi, false) AS ok FROM p)
SELECT dt, po_code, prod_name, prod_market, prod_specifications, prod_factory, prod_area, prod_price,
       plat_source_remark, crawl_time,
       CASE WHEN ok THEN lo END AS low_price, CASE WHEN ok THEN hi END AS high_price,
       CASE WHEN ok THEN 1 ELSE 0 END AS valid
FROM q
