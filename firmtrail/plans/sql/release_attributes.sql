-- The attributes of the one row that counts per taxpayer and release.
-- uses: tax_years_typed
select distinct on (registry_code, release_date)
       registry_code, taxpayer_type, release_date, taxpayer_name, activity_name, section_code,
       county, municipality,
       case coalesce(county, '')
           when '' then 'Unknown'
           when 'Harju' then if(municipality = 'Tallinn', 'Tallinn', 'Harju (excl. Tallinn)')
           when 'Tartu' then if(municipality = 'Tartu linn', 'Tartu city', 'Rest of Estonia')
           else 'Rest of Estonia'
       end as region_group
from tax_years_typed
left join sections using (activity_name)
order by retrieved_at desc, source_name desc, snapshot_id desc, source_row desc
