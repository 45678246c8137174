-- Totals and same-company sums. `x + 0 * y` is x where y is known, and null elsewhere.
-- uses: company_quarter_facts
select f.tax_year, f.quarter, f.year_quarter, f.quarter_end_date, f.section_code,
       ifnull(section_name, 'Unknown sector') as section_name,
       f.region_group, ifnull(f.county, 'Unknown') as county,
       count(*) filter (f.has_any_value) as n_companies_reporting,
       count(f.employees) as n_companies_with_employee_count,
       count(*) filter (f.employees > 0) as n_employers,
       sum(f.employees)::bigint as employees,
       sum(f.turnover)::bigint as turnover,
       sum(f.labour_taxes)::bigint as labour_taxes,
       sum(f.state_taxes)::bigint as state_taxes,
       sum(if(f.employees > 0, f.turnover, null))::bigint as turnover_of_employers,
       sum(if(f.employees > 0, f.employees + 0 * f.turnover, null))::bigint
           as employees_of_employers,
       count(f.employees + 0 * y.employees) as n_matched_yoy_employees,
       sum(f.employees + 0 * y.employees)::bigint as employees_matched_current_yoy,
       sum(y.employees + 0 * f.employees)::bigint as employees_matched_previous_yoy,
       sum(f.turnover + 0 * y.turnover)::bigint as turnover_matched_current_yoy,
       sum(y.turnover + 0 * f.turnover)::bigint as turnover_matched_previous_yoy,
       sum(f.labour_taxes + 0 * y.labour_taxes)::bigint as labour_taxes_matched_current_yoy,
       sum(y.labour_taxes + 0 * f.labour_taxes)::bigint as labour_taxes_matched_previous_yoy,
       sum(f.employees + 0 * q.employees)::bigint as employees_matched_current_qoq,
       sum(q.employees + 0 * f.employees)::bigint as employees_matched_previous_qoq,
       count(*) filter (f.attributes_lag_days > 45) as n_companies_sector_not_point_in_time
from company_quarter_facts f
left join sections on sections.section_code = f.section_code
left join company_quarter_facts y
  on y.registry_code = f.registry_code and y.year_quarter = f.year_quarter - 10
left join company_quarter_facts q
  on q.registry_code = f.registry_code
 and q.quarter_end_date = date_trunc('quarter', f.quarter_end_date)::date - 1
group by all
