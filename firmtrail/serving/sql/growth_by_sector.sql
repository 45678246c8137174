-- Same-company growth of the known sectors in the newest quarter.
-- uses: growth_base
select *, (rank() over (partition by metric order by yoy_growth, section_code))::integer
          as sort_position
from (
    select metric, year_quarter, section_code, section_name, sum(total)::bigint as total,
           sum(b.matched_current)::bigint as matched_current,
           sum(b.matched_previous)::bigint as matched_previous,
           sum(b.matched_current) / sum(b.matched_previous) - 1 as yoy_growth
    from growth_base b
    where section_code <> '?' and year_quarter = (select max(year_quarter) from growth_base)
    group by all
)
where matched_previous > 0
