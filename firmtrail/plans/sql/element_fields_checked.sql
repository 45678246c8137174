-- Each checked field of each element row, and whether it is valid.
select source_name, snapshot_id, source_row, column_name, raw_text,
       coalesce(case column_name
           when 'report_id' then raw_text is not null
           when 'value_text' then regexp_full_match(raw_text, '-?\d{1,16}(\.\d\d?)?')
           else raw_text is not null or coalesce(statement_name, '') in ('', 'PDF')
       end, false) as is_valid
from (
    select source_name, snapshot_id, source_row, statement_name,
           nullif(columns('^(report_id|element_code|value_text)$'), '') as "\1"
    from element_rows
) unpivot include nulls (raw_text for column_name in (report_id, element_code, value_text))
