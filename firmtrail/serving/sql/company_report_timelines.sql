-- Each company's fiscal years, numbered from its oldest.
-- uses: annual_fundamentals
select registry_code,
       (rank() over (partition by registry_code order by fiscal_year))::integer as sort_position,
       fiscal_year, revenue, net_profit, labour_expense, fte_employees, total_assets, equity,
       n_conflicting_elements
from annual_fundamentals
