-- The seven checks on typed tax rows.
-- uses: source_rows_checked
select check_name, count(passes) as n_checked, count(*) filter (not passes) as n_failed,
       n_failed = 0 as passed
from unnest([
    'company_code_format', 'type_accepted', 'activity_known', 'county_parsed',
    'taxes_not_negative', 'employees_not_negative', 'unpublished_quarters_empty'
]) checks (check_name)
left join source_rows_checked using (check_name)
group by check_name
