-- The newest report of each company and fiscal year.
-- uses: reports_typed
select distinct on (registry_code, fiscal_year) reports_typed.*, n_releases_seen
from reports_typed
join (
    select registry_code, fiscal_year, count(distinct (source_name, snapshot_id)) as n_releases_seen
    from reports_typed group by all
) using (registry_code, fiscal_year)
order by retrieved_at desc, source_name desc, snapshot_id desc, source_row desc
