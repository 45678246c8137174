-- The match rate among the companies that reported in the newest quarter.
-- uses: register_join_coverage
select max(last_reporting_year_quarter) as year_quarter, count(*) as n_companies,
       count(*) filter (is_matched) as n_matched,
       n_matched / nullif(n_companies, 0) as match_rate,
       ifnull(match_rate >= 0.97, true) as passed
from (
    from register_join_coverage
    qualify last_reporting_year_quarter = max(last_reporting_year_quarter) over ()
)
