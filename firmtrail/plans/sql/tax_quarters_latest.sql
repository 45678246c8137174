-- Each published quarter from the newest release that holds it.
-- uses: tax_quarters_all_releases
select q.* exclude (release_date, is_published, source_name, snapshot_id, source_row, retrieved_at),
       q.release_date as value_release_date,
       q.release_date = (
           select max(y.release_date) from tax_quarters_all_releases y
           where y.is_published and y.tax_year = q.tax_year
       ) as is_in_latest_release,
       newest.n_releases_seen, source_name, snapshot_id, source_row
from tax_quarters_all_releases q
join (
    select registry_code, year_quarter, max(release_date) as release_date,
           count(*) as n_releases_seen
    from tax_quarters_all_releases where is_published group by all
) newest using (registry_code, year_quarter, release_date)
