-- Taxed companies by match reason.
-- uses: register_join_coverage
select match_reason, count(*) as n_companies,
       count(*) filter (is_reporting) as n_reporting_in_newest_quarter,
       (rank() over (order by n_companies desc, match_reason))::integer as sort_position
from (
    select *, last_reporting_year_quarter = max(last_reporting_year_quarter) over () as is_reporting
    from register_join_coverage
)
group by match_reason
