-- uses: warehouse_tables
SELECT * FROM fact
