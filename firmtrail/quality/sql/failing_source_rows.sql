-- The source rows that fail a check.
-- uses: source_rows_checked
select * exclude (passes) from source_rows_checked where not passes
