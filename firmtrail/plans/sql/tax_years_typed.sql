-- The tax rows whose fields are all valid, typed.
-- uses: tax_fields_checked
select registry_code, taxpayer_type,
       nullif(trim(taxpayer_name, ' '), '') as taxpayer_name,
       nullif(trim(activity_name, ' '), '') as activity_name,
       nullif(trim(county_text, ' '), '') as county_text,
       case when contains(county_text, '(')
            then nullif(trim(split_part(county_text, '(', 1), ' '), '') end as county,
       nullif(trim(regexp_extract(trim(county_text, ' '), '\(([^)]*)\)$', 1), ' '), '')
           as municipality,
       try_cast(tax_year as integer) as tax_year,
       try_strptime(data_date, '%d.%m.%Y')::date as release_date,
       try_cast(columns('^(state_taxes|labour_taxes|turnover)_q\d$') as bigint),
       try_cast(columns('^employees_q\d$') as integer),
       source_name, snapshot_id, source_row, retrieved_at
from tax_rows
semi join (
    select source_name, snapshot_id, source_row from tax_fields_checked
    group by all having bool_and(is_valid)
) using (source_name, snapshot_id, source_row)
