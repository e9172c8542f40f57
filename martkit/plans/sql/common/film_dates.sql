film_dates AS (
  SELECT Title, Director, m AS Release_Month,
         CASE WHEN m IS NOT NULL AND Year IS NOT NULL AND Release_Date IS NOT NULL
              THEN try_strptime(CAST(Year AS VARCHAR) || '-' || CAST(m AS VARCHAR) || '-' || CAST(Release_Date AS VARCHAR), '%Y-%m-%d')::DATE
         END AS Release_Date,
         Year * 365 + (m - 1) * 30 + Release_Date AS Numerical_Date
  FROM (
    SELECT *, CAST(CASE Release_Month
      WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4
      WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8
      WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END AS BIGINT) AS m
    FROM films))
