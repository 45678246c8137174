-- The nine checks on register, report and element rows before typing.
-- uses: source_rows_checked
select check_name, table_name, count(passes) as n_checked, count(*) filter (not passes) as n_failed,
       n_failed = 0 as passed
from (
    select 'register_rows', unnest(['register_code_filled', 'legal_form_filled', 'status_accepted'])
    union all select 'report_rows', unnest(['element_report_id_filled', 'fiscal_year_filled'])
    union all select 'element_rows',
        unnest(['report_id_filled', 'value_filled', 'value_format', 'element_code_filled'])
) checks (table_name, check_name)
left join source_rows_checked using (table_name, check_name)
group by check_name, table_name
