-- Wide daily panel of the margin-input market codes (DuckDB).
WITH w AS (
  SELECT dt,
         max(securities_price) FILTER (WHERE wind_code = 'M0066351') AS M0066351,
         max(securities_price) FILTER (WHERE wind_code = 'S5443799') AS S5443799,
         max(securities_price) FILTER (WHERE wind_code = 'S5122021') AS S5122021,
         max(securities_price) FILTER (WHERE wind_code = 'S5400550') AS S5400550,
         max(securities_price) FILTER (WHERE wind_code = 'S5431502') AS S5431502,
         max(securities_price) FILTER (WHERE wind_code = 'S5431505') AS S5431505,
         max(securities_price) FILTER (WHERE wind_code = 'S0203118') AS S0203118,
         max(securities_price) FILTER (WHERE wind_code = 'S0031869') AS S0031869,
         max(securities_price) FILTER (WHERE wind_code = 'S5431475') AS S5431475,
         max(securities_price) FILTER (WHERE wind_code = 'S5431478') AS S5431478,
         max(securities_price) FILTER (WHERE wind_code = 'M0086441') AS M0086441,
         max(securities_price) FILTER (WHERE wind_code = 'M0096604') AS M0096604,
         max(securities_price) FILTER (WHERE wind_code = 'S0266365') AS S0266365,
         max(securities_price) FILTER (WHERE wind_code = 'S0266431') AS S0266431,
         max(securities_price) FILTER (WHERE wind_code = 'M0000185') AS M0000185,
         max(securities_price) FILTER (WHERE wind_code = 'S5443282') AS S5443282,
         max(securities_price) FILTER (WHERE wind_code = 'S0266499') AS S0266499,
         max(securities_price) FILTER (WHERE wind_code = 'S0164028') AS S0164028,
         max(securities_price) FILTER (WHERE wind_code = 'S5111905') AS S5111905,
         max(securities_price) FILTER (WHERE wind_code = 'M0067855') AS M0067855
  FROM market_series
  WHERE wind_code IN ('M0066351', 'S5443799', 'S5122021', 'S5400550', 'S5431502', 'S5431505', 'S0203118', 'S0031869', 'S5431475', 'S5431478', 'M0086441', 'M0096604', 'S0266365', 'S0266431', 'M0000185', 'S5443282', 'S0266499', 'S0164028', 'S5111905', 'M0067855')
  GROUP BY dt)
SELECT dt, M0066351, S5443799, S5122021, S5400550, S5431502, S5431505, S0203118, S0031869, S5431475, S5431478, M0086441, M0096604, S0266365, S0266431, M0000185, S5443282, S0266499, S0164028, S5111905, last_value(M0067855 IGNORE NULLS) OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS M0067855,
       CASE WHEN dt < DATE '2018-01-01' THEN 1.17 ELSE 1.13 END AS vat_rates
FROM w
