-- Calendar-year reports beside the four tax quarters of the same year.
-- uses: annual_fundamentals, tax_quarters_latest
select registry_code, fiscal_year, section_code, region_group, size_category_selected,
       sales[1] + sales[2] + sales[3] + sales[4] as tax_turnover_4q,
       revenue as ar_revenue,
       if(revenue <> 0, tax_turnover_4q / revenue, null) as turnover_to_revenue_ratio,
       taxes[1] + taxes[2] + taxes[3] + taxes[4] as tax_labour_taxes_4q,
       labour_expense as ar_labour_expense,
       if(labour_expense <> 0, tax_labour_taxes_4q / labour_expense, null)
           as labour_taxes_to_expense_ratio,
       (heads[1] + heads[2] + heads[3] + heads[4]) / 4 as tax_avg_employees,
       fte_employees as ar_fte_employees,
       if(fte_employees <> 0, tax_avg_employees / fte_employees, null) as employees_to_fte_ratio
from annual_fundamentals
join (
    select registry_code, tax_year as fiscal_year,
           list(turnover) as sales, list(labour_taxes) as taxes, list(employees::bigint) as heads
    from tax_quarters_latest where taxpayer_type = 'Company' group by all
) using (registry_code, fiscal_year)
where is_calendar_year and has_elements and len(sales) = 4
