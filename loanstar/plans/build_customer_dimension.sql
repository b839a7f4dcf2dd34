-- uses: warehouse_tables
SELECT * FROM dim_customers
