-- Activity names that the sector list lacks.
-- uses: tax_years_typed
select activity_name, count(*) as n_rows, count(distinct registry_code) as n_taxpayers,
       min(release_date) as first_release_date, max(release_date) as last_release_date
from tax_years_typed
anti join sections using (activity_name)
where activity_name is not null
group by activity_name
