-- Each checked field of each tax row that passes the privacy filter, and whether it is valid.
select source_name, snapshot_id, source_row, column_name, raw_text,
       coalesce(case
           when column_name = 'registry_code' then raw_text is not null
           when column_name = 'tax_year' then regexp_full_match(raw_text, '[1-9]\d\d\d')
           when column_name = 'data_date' then regexp_full_match(raw_text, '\d\d?\.\d\d?\.\d{4}')
               and year(try_strptime(raw_text, '%d.%m.%Y')) >= 1
           when raw_text is null then true
           when not regexp_full_match(raw_text, '-?\d+') then false
           when column_name like 'employees%' then try_cast(raw_text as integer) is not null
           else try_cast(raw_text as bigint) is not null
       end, false) as is_valid
from (
    select source_name, snapshot_id, source_row,
           nullif(columns('^(registry_code|tax_year|data_date|.*_q\d)$'), '') as "\1"
    from tax_rows
    where taxpayer_type not in ('', 'Self-employed person', 'Non-resident')
) unpivot include nulls (
    raw_text for column_name in (columns(* exclude (source_name, snapshot_id, source_row)))
)
