-- Newest operating rate per day, polymer, material and product (DuckDB).
WITH e AS (
  SELECT response_id, fetched_at, unnest(entity) AS x FROM rate_responses WHERE code = '200'),
f AS (
  SELECT response_id, fetched_at, x.id AS eid, try_strptime(trim(x.date), '%Y-%m-%d')::DATE AS dt,
         x.categoryName AS po_type, x.materialName AS prod_name, x.productName AS prod_standard,
         x.operatingRate AS operating_rate
  FROM e),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dt, po_type, prod_name, prod_standard
                               ORDER BY fetched_at DESC, response_id DESC, eid DESC) AS rk
  FROM f
  WHERE dt IS NOT NULL AND po_type IS NOT NULL AND prod_name IS NOT NULL AND prod_standard IS NOT NULL)
SELECT dt, po_type, prod_name, prod_standard, operating_rate FROM r WHERE rk = 1
