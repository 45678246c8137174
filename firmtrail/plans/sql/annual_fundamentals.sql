-- Business companies' latest reports with their figures and the first release after the period.
-- uses: reports_latest, element_values, release_attributes
select r.registry_code, fiscal_year, report_id, element_report_id, legal_form_short,
       period_start, period_end,
       period_start::varchar = fiscal_year || '-01-01'
           and period_end::varchar = fiscal_year || '-12-31' as is_calendar_year,
       submitted_date, is_consolidated, is_audited, size_category_selected, company_status_name,
       filed['Revenue'] as revenue,
       filed['TotalProfitLoss'] as operating_profit,
       filed['TotalProfitLossBeforeTax'] as profit_before_tax,
       filed['TotalAnnualPeriodProfitLoss'] as net_profit,
       filed['LaborExpense'] as labour_expense,
       filed['EmployeeExpense'] as employee_expense_income_statement,
       filed['AverageNumberOfEmployeesInFullTimeEquivalentUnits'] as fte_employees,
       filed['DepreciationAndImpairmentLossReversal'] as depreciation,
       filed['Assets'] as total_assets,
       filed['CurrentAssets'] as current_assets,
       filed['NonCurrentAssets'] as non_current_assets,
       filed['CashAndCashEquivalents'] as cash,
       filed['Equity'] as equity,
       filed['IssuedCapital'] as issued_capital,
       filed['CurrentLiabilities'] as current_liabilities,
       filed['NonCurrentLiabilities'] as non_current_liabilities,
       ifnull(n_codes, 0) as n_elements,
       ifnull(n_codes - n_values, 0) as n_conflicting_elements,
       n_elements > 0 as has_elements,
       ifnull(a.section_code, '?') as section_code,
       ifnull(a.region_group, 'Unknown') as region_group,
       a.release_date as attributes_release_date
from reports_latest r
left join (
    select element_report_id, map_from_entries(list((element_code, value))) as filed,
           count(*) as n_codes, count(value) as n_values
    from element_values group by all
) using (element_report_id)
left join lateral (
    select * from release_attributes a
    where a.registry_code = r.registry_code and a.release_date > r.period_end
    order by a.release_date limit 1
) a on true
where legal_form_short in ('OÜ', 'AS', 'UÜ', 'TÜH', 'TÜ', 'FIL', 'SE', 'SCE', 'EMÜ')
