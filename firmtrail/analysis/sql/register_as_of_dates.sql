-- The versions that were valid on each of four dates.
-- uses: company_history
select as_of_date, registry_code, version_number, valid_from, valid_to, is_present, company_name,
       legal_form, status_code, vat_number, area_code, county, address
from unnest(['2025-06-30', '2025-12-31', '2026-03-31', '2026-06-30']::date[]) dates (as_of_date)
join company_history on as_of_date >= valid_from and as_of_date < ifnull(valid_to, 'infinity')
