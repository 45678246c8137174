-- The three medians of each year as rows.
-- uses: source_consistency_by_year
select fiscal_year,
       unnest(['turnover_to_revenue', 'labour_taxes_to_expense', 'headcount_to_fte']) as ratio_name,
       unnest([turnover_to_revenue, labour_taxes_to_expense, headcount_to_fte]) as median_ratio
from source_consistency_by_year
