-- The versions valid on each snapshot date, and how those that start on it came about.
-- uses: register_typed, company_history
select snapshot_date,
       count(*) filter (h.is_present) as n_present,
       count(*) filter (h.valid_from = snapshot_date and h.version_number = 1) as n_new,
       count(*) filter (h.valid_from = snapshot_date and not h.is_present) as n_left,
       count(*) filter (h.is_present and not ended.is_present) as n_returned,
       count(*) filter (h.is_present and ended.is_present) as n_changed
from (select distinct snapshot_date from register_typed)
join company_history h
  on snapshot_date >= h.valid_from and snapshot_date < ifnull(h.valid_to, 'infinity')
left join company_history ended
  on ended.registry_code = h.registry_code and ended.valid_to = snapshot_date
group by snapshot_date
