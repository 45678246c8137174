-- The growth mart by metric, summed over counties, without the unknown region.
-- uses: sector_region_quarter
select metric, year_quarter, region_group, section_code, section_name,
       sum(total)::bigint as total,
       sum(matched_current)::bigint as matched_current,
       sum(matched_previous)::bigint as matched_previous,
       sum(n_companies_reporting)::bigint as n_companies,
       sum(n_matched_yoy_employees)::bigint as n_matched,
       sum(columns('^(.*_of_employers)$'))::bigint as "\1"
from (
    select *,
           unnest(['employees', 'turnover', 'labour_taxes']) as metric,
           unnest([employees, turnover, labour_taxes]) as total,
           unnest([*columns('_matched_current_yoy')]) as matched_current,
           unnest([*columns('_matched_previous_yoy')]) as matched_previous
    from sector_region_quarter
    where region_group <> 'Unknown'
)
group by all
