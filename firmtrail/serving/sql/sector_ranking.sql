-- The known sectors of the year before the newest, ranked if they have 20 reports.
-- uses: sector_fundamentals_year
select * exclude (n_with_revenue, fte_median, labour_expense_total),
       n_reports >= 20 as is_ranked,
       if(is_ranked, row_number() over (
           order by is_ranked desc, revenue_per_fte nulls last, section_code
       ), null)::integer as revenue_per_fte_position,
       if(is_ranked, row_number() over (
           order by is_ranked desc, net_margin_median nulls last, section_code
       ), null)::integer as net_margin_position
from sector_fundamentals_year
where section_code <> '?' and fiscal_year = (
    select list_min(list_reverse_sort(list(distinct fiscal_year))[:2])
    from sector_fundamentals_year where section_code <> '?'
)
