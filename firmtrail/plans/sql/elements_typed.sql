-- The element rows whose fields are all valid, typed.
-- uses: element_fields_checked
select report_id,
       nullif(columns('^(statement_name|element_label|element_code)$'), '') as "\1",
       value_text,
       try_cast(value_text as decimal(18, 2)) as value,
       try_cast(regexp_extract(source_name, '\d{4}$') as integer) as file_fiscal_year,
       cutoff_date as release_cutoff_date,
       source_name, snapshot_id, source_row, retrieved_at
from element_rows
semi join (
    select source_name, snapshot_id, source_row from element_fields_checked
    group by all having bool_and(is_valid)
) using (source_name, snapshot_id, source_row)
