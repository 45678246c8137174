-- Median ratios of tax figures to reported figures, where both are above zero.
-- uses: tax_vs_annual_report
select fiscal_year, count(*) as n_companies,
       median(sales) as turnover_to_revenue,
       avg((sales >= 0.75 and sales <= 1.25)::integer) as share_turnover_within_25pct,
       median(labour) as labour_taxes_to_expense,
       median(staff) as headcount_to_fte
from (
    select fiscal_year,
           if(ar_revenue > 0 and tax_turnover_4q > 0, turnover_to_revenue_ratio, null) as sales,
           if(ar_labour_expense > 0 and tax_labour_taxes_4q > 0,
              labour_taxes_to_expense_ratio, null) as labour,
           if(ar_fte_employees > 0 and tax_avg_employees > 0, employees_to_fte_ratio, null) as staff
    from tax_vs_annual_report
)
group by fiscal_year
