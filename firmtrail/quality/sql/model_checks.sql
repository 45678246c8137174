-- The nine checks that gate publishing.
-- uses: tax_years_typed, tax_quarters_all_releases, tax_quarters_latest, company_quarter_facts
-- uses: company_history, reports_latest, annual_fundamentals, sector_region_quarter
-- uses: register_match_rate
select *, n_failed = 0 as passed
from (
    select 'unpivot_rows', 4 * count(*),
           abs(4 * count(*) - (select count(*) from tax_quarters_all_releases))
    from (select distinct registry_code, tax_year, release_date from tax_years_typed)
    union all
    select 'fact_rows', count(*), abs(count(*) - (select count(*) from company_quarter_facts))
    from tax_quarters_latest where taxpayer_type = 'Company'
    union all
    select 'history_sound', count(*), count(*) filter (not is_sound)
    from (
        select list(valid_to order by valid_from)[:-2] = list(valid_from order by valid_from)[2:]
               and count(*) filter (is_current) = 1
               and count(*) filter (valid_to <= valid_from) = 0 as is_sound
        from company_history group by registry_code
    )
    union all
    select 'report_id_unique', count(*), count(*) filter (n > 1)
    from (select count(*) as n from reports_latest group by report_id)
    union all
    select 'element_report_id_unique', count(*), count(*) filter (n > 1)
    from (select count(*) as n from reports_latest group by element_report_id)
    union all
    select 'attributes_found', count(*), count(*) - count(attributes_release_date)
    from company_quarter_facts
    union all
    select 'fte_not_negative', count(*), count(*) filter (fte_employees < 0)
    from annual_fundamentals
    union all
    select 'matched_within_total', count(*),
           count(*) filter (ifnull(employees, 0) < ifnull(employees_matched_current_yoy, 0))
    from sector_region_quarter
    union all
    select 'match_rate', 1, if(passed, 0, 1) from register_match_rate
) checks (check_name, n_checked, n_failed)
