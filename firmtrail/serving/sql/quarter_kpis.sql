-- The headline figures of each metric and quarter.
-- uses: growth_base
select metric, year_quarter, (year_quarter // 10) || ' Q' || (year_quarter % 10) as quarter_label,
       (dense_rank() over (order by year_quarter desc))::integer as quarter_position,
       ifnull(sum(total), 0)::bigint as total,
       ifnull(sum(matched_current), 0) / nullif(sum(matched_previous), 0) - 1 as yoy_growth,
       sum(n_companies)::bigint as n_companies,
       ifnull(sum(turnover_of_employers), 0) / nullif(sum(employees_of_employers), 0)
           as turnover_per_employee
from growth_base
group by metric, year_quarter
