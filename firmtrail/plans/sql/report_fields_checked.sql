-- Each checked field of each annual-report row, and whether it is valid.
select source_name, snapshot_id, source_row, column_name, raw_text,
       coalesce(case
           when column_name in ('report_id', 'registry_code') then raw_text is not null
           when column_name = 'fiscal_year' then regexp_full_match(raw_text, '[1-9]\d\d\d')
           else raw_text is null or regexp_full_match(raw_text, '\d\d?\.\d\d?\.\d{4}')
               and year(try_strptime(raw_text, '%d.%m.%Y')) >= 1
       end, false) as is_valid
from (
    select source_name, snapshot_id, source_row,
           nullif(columns('^(report_id|registry_code|fiscal_year|period_.*|submitted_date)$'), '')
               as "\1"
    from report_rows
) unpivot include nulls (
    raw_text for column_name in (columns(* exclude (source_name, snapshot_id, source_row)))
)
