-- Capacity cell-months per geounit and month of the year/month text.
SELECT geounit,
       CASE WHEN try_cast(split_part(trim(year_month), '/', 2) AS INTEGER) BETWEEN 1 AND 12
                 AND len(string_split(trim(year_month), '/')) = 2
            THEN make_date(try_cast(split_part(trim(year_month), '/', 1) AS INTEGER),
                           try_cast(split_part(trim(year_month), '/', 2) AS INTEGER), 1) END AS month,
       coalesce(SUM(cell_months), 0.0) AS cell_months
FROM cell_capacity GROUP BY 1, 2
