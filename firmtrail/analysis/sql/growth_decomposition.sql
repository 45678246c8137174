-- Every company's value beside its value a year before, whichever of the two exist.
-- uses: tax_quarters_latest
with figures as (
    select registry_code, year_quarter,
           unnest(['employees', 'turnover', 'labour_taxes']) as metric,
           unnest([employees, turnover, labour_taxes]) as later
    from tax_quarters_latest where taxpayer_type = 'Company'
)
select metric, year_quarter,
       count(later - earlier) as n_matched,
       count(later) filter (earlier is null) as n_entering,
       count(earlier) filter (later is null) as n_leaving,
       ifnull(sum(later), 0)::bigint as total_current,
       ifnull(sum(earlier), 0)::bigint as total_previous,
       ifnull(sum(later - earlier), 0)::bigint as matched_change,
       ifnull(sum(later) filter (earlier is null), 0)::bigint as entering_total,
       ifnull(sum(earlier) filter (later is null), 0)::bigint as leaving_total
from figures
full join (
    select registry_code, year_quarter + 10 as year_quarter, metric, later as earlier from figures
) using (registry_code, year_quarter, metric)
where year_quarter in (select f.year_quarter from figures f)
  and year_quarter - 10 in (select f.year_quarter from figures f)
group by metric, year_quarter
