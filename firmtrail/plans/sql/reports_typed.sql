-- The annual-report rows whose fields are all valid, typed.
-- uses: report_fields_checked
select report_id,
       nullif(filled_report_id, '') as filled_report_id,
       if(filled_report_id <> '', filled_report_id, report_id) as element_report_id,
       registry_code,
       nullif(columns('^(legal_form_short|company_status_name)$'), '') as "\1",
       try_cast(fiscal_year as integer) as fiscal_year,
       nullif(consolidated, '') = 'Jah' as is_consolidated,
       try_strptime(columns('^(period_.*|submitted_date)$'), '%d.%m.%Y')::date as "\1",
       nullif(audited, '') = 'Jah' as is_audited,
       nullif(columns('^(size_category_.*|audit.*_type)$'), '') as "\1",
       cutoff_date as release_cutoff_date,
       source_name, snapshot_id, source_row, retrieved_at
from report_rows
semi join (
    select source_name, snapshot_id, source_row from report_fields_checked
    group by all having bool_and(is_valid)
) using (source_name, snapshot_id, source_row)
