-- Totals, ratios of sums and exact medians of the reports that have figures.
-- uses: annual_fundamentals
select fiscal_year, section_code, ifnull(section_name, 'Unknown sector') as section_name,
       count(*) as n_reports, count(revenue) as n_with_revenue,
       sum(revenue) as revenue_total, median(sales::double) as revenue_median,
       sum(fte_employees) as fte_total, median(staff::double) as fte_median,
       sum(labour_expense) as labour_expense_total,
       sum(revenue + 0 * staff) / sum(staff + 0 * revenue) as revenue_per_fte,
       sum(labour_expense + 0 * sales) / sum(sales + 0 * labour_expense)
           as labour_expense_share_of_revenue,
       median(net_profit / sales) as net_margin_median,
       avg((net_profit < 0)::integer) as share_loss_making,
       median(equity / assets) as equity_ratio_median
from (
    select *,
           if(revenue > 0, revenue, null) as sales,
           if(fte_employees > 0, fte_employees, null) as staff,
           if(total_assets > 0, total_assets, null) as assets
    from annual_fundamentals where has_elements
)
left join sections using (section_code)
group by all
