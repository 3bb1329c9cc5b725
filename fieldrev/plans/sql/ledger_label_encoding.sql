-- Service ledger text columns replaced by their 0-based code-point rank.
WITH l AS (
    SELECT posting_id, month_date, coalesce(geounit, 'Unknown') AS geounit,
           coalesce(sub_business_line, 'Unknown') AS sub_business_line,
           coalesce(account_category, 'Unknown') AS account_category, coalesce(gl_account, 'Unknown') AS gl_account,
           coalesce(country, 'Unknown') AS country, coalesce(customer_account, 'Unknown') AS customer_account,
           coalesce(profit_center, 'Unknown') AS profit_center, coalesce(ticket_number, 'Unknown') AS ticket_number,
           revenue
    FROM ({ledger_service_revenue})
)
SELECT posting_id, month_date,
       CAST(dense_rank() OVER (ORDER BY geounit) - 1 AS INTEGER) AS geounit,
       CAST(dense_rank() OVER (ORDER BY sub_business_line) - 1 AS INTEGER) AS sub_business_line,
       CAST(dense_rank() OVER (ORDER BY account_category) - 1 AS INTEGER) AS account_category,
       CAST(dense_rank() OVER (ORDER BY gl_account) - 1 AS INTEGER) AS gl_account,
       CAST(dense_rank() OVER (ORDER BY country) - 1 AS INTEGER) AS country,
       CAST(dense_rank() OVER (ORDER BY customer_account) - 1 AS INTEGER) AS customer_account,
       CAST(dense_rank() OVER (ORDER BY profit_center) - 1 AS INTEGER) AS profit_center,
       CAST(dense_rank() OVER (ORDER BY ticket_number) - 1 AS INTEGER) AS ticket_number,
       revenue
FROM l
