-- The register rows whose fields are all valid, typed.
-- uses: register_fields_checked
select registry_code,
       nullif(trim(company_name, ' '), '') as company_name,
       nullif(columns('^(legal_form.*|vat_number|status_.*)$'), '') as "\1",
       try_strptime(first_entry_date, '%d.%m.%Y')::date as first_entry_date,
       nullif(columns('^(area_.*)$'), '') as "\1",
       nullif(trim(regexp_extract(area_name, '([^,]*) maakond[[:space:]]*$', 1), ' '), '')
           as county,
       nullif(columns('^(postal_code|address)$'), '') as "\1",
       try_cast(snapshot_id[:10] as date) as snapshot_date,
       source_name, snapshot_id, source_row, retrieved_at
from register_rows
semi join (
    select source_name, snapshot_id, source_row from register_fields_checked
    group by all having bool_and(is_valid)
) using (source_name, snapshot_id, source_row)
