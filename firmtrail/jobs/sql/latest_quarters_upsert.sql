-- All latest values, with what the newest release did to each.
-- uses: tax_years_typed, tax_quarters_latest, tax_revisions
select *,
       case
           when value_release_date < (select max(release_date) from tax_years_typed) then 'carried'
           when n_releases_seen = 1 then 'inserted'
           when exists (
               from tax_revisions r
               where r.registry_code = q.registry_code and r.tax_year = q.tax_year
                 and r.quarter = q.quarter and r.release_date = q.value_release_date
           ) then 'revised'
           else 'confirmed'
       end as merge_action
from tax_quarters_latest q
