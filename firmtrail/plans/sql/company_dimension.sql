-- The current register version beside the newest attributes as a taxed company.
-- uses: company_history, release_attributes
select registry_code, ifnull(company_name, taxpayer_name) as company_name,
       legal_form, status_code, status_name, ifnull(is_present, false) as is_in_register_now,
       area_code, area_name, h.county as register_county, section_code, activity_name,
       a.county as tax_county, municipality as tax_municipality,
       ifnull(region_group, 'Unknown') as region_group,
       release_date as tax_last_release_date, taxpayer_type is not null as is_tax_company,
       list_min(starts) as first_seen_in_register_snapshot,
       ifnull(len(starts), 0) as n_register_versions
from (
    select *, list(valid_from) over (partition by registry_code) as starts
    from company_history qualify is_current
) h
full join (
    select distinct on (registry_code) * from release_attributes
    where taxpayer_type = 'Company' order by release_date desc
) a using (registry_code)
