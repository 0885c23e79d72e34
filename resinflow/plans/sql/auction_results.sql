-- Distinct PE auction lots with numeric deal price (DuckDB).
WITH a AS (
  SELECT link, data_list,
         CAST(try_strptime(trim(replace(replace(upload_time, '[', ''), ']', '')),
                           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS dt
  FROM pe_reports WHERE report_type = 'PE竞拍结果'),
e AS (SELECT dt, link, unnest(data_list) AS m FROM a WHERE dt IS NOT NULL),
l AS (
  SELECT dt, m['产品类型'] AS type_name,
         CASE m['产品类型'] WHEN '线性' THEN 'LLDPE' WHEN '低压' THEN 'HDPE' WHEN '高压' THEN 'LDPE' END AS prod_name,
         m['产品牌号'] AS prod_brand, m['交货地'] AS delivery_place, m['成交价'] AS transaction_price,
         m['成交率'] AS turnover_rate, m['挂单量（吨）'] AS pending_order_amount, m['成交量（吨）'] AS trading_amount,
         link AS url_link,
         try_cast(regexp_replace(CASE WHEN strpos(m['成交价'], '-') > 0
                                      THEN regexp_extract(m['成交价'], '^(.*)-', 1) ELSE m['成交价'] END,
                                 '^\s+|\s+$', '', 'g') AS DOUBLE) AS p
  FROM e)
SELECT DISTINCT dt, type_name, prod_name, prod_brand, delivery_place, transaction_price, turnover_rate,
       pending_order_amount, trading_amount, url_link, CASE WHEN isfinite(p) THEN p END AS prod_price
FROM l
