-- uses: warehouse_tables
SELECT branch_id, branch_name, region, country, manager_name, opened_date, branch_type
FROM clean_branches
