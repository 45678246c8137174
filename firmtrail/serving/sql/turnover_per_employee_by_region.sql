-- Turnover per employee by quarter and region.
-- uses: growth_base
select *, turnover_of_employers / employees_of_employers as turnover_per_employee,
       (rank() over (
           partition by year_quarter order by turnover_per_employee, region_group
       ))::integer as sort_position
from (
    select year_quarter, region_group, sum(columns('^(.*_of_employers)$'))::bigint as "\1"
    from growth_base where metric = 'employees' group by all
)
where employees_of_employers > 0
