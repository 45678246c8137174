-- Companies' latest quarters, with the release after each and the register version at its end.
-- uses: tax_quarters_latest, release_attributes, company_history
select q.* exclude (
           taxpayer_type, source_name, snapshot_id, source_row, next_release, version_then
       ),
       a.taxpayer_name as company_name, ifnull(a.section_code, '?') as section_code,
       a.activity_name, a.county, a.municipality, ifnull(a.region_group, 'Unknown') as region_group,
       next_release as attributes_release_date,
       (next_release - quarter_end_date)::integer as attributes_lag_days,
       attributes_lag_days <= 45 as attributes_are_point_in_time,
       if(used.registry_code is null, 'not_in_register_snapshots',
          if(version_then is null, 'earliest_known_version', 'as_of_quarter_end'))
           as register_attributes_basis,
       ifnull(used.legal_form, (
           select h.legal_form from company_history h
           where h.registry_code = q.registry_code and h.version_number = 1
       )) as legal_form,
       used.status_code as register_status_code,
       q.registry_code in (
           select h.registry_code from company_history h where h.is_current and h.is_present
       ) as is_in_register_now
from (
    select *,
           (select min(a.release_date) from release_attributes a
            where a.registry_code = t.registry_code and a.taxpayer_type = 'Company'
              and a.release_date > t.quarter_end_date) as next_release,
           (select max(h.version_number) from company_history h
            where h.registry_code = t.registry_code
              and h.valid_from <= t.quarter_end_date) as version_then
    from tax_quarters_latest t
    where taxpayer_type = 'Company'
) q
left join release_attributes a
  on a.registry_code = q.registry_code and a.release_date = next_release
left join company_history used
  on used.registry_code = q.registry_code and used.version_number = ifnull(version_then, 1)
