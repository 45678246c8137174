-- For each report and kind of match, the closest of the releases that qualify.
-- uses: reports_latest, release_attributes
select distinct on (r.registry_code, fiscal_year, match_mode)
       r.registry_code, fiscal_year, match_mode, period_end, release_date,
       (release_date - period_end)::integer as lag_days, section_code, region_group
from (
    select *,
           unnest(['forward_strict', 'forward_inclusive', 'backward_strict', 'backward_inclusive'])
               as match_mode
    from reports_latest
) r
left join release_attributes a on a.registry_code = r.registry_code and case match_mode
    when 'forward_strict' then release_date > period_end
    when 'forward_inclusive' then release_date >= period_end
    when 'backward_strict' then release_date < period_end
    else release_date <= period_end
end
order by abs(lag_days)
