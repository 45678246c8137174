-- Tracked attributes that differ between a company's consecutive present versions.
-- uses: company_history
select registry_code, valid_from as changed_on, attribute,
       lag(new_value) over versions as old_value, new_value,
       lag(valid_to) over versions < valid_from as after_absence
from (from company_history where is_present) unpivot include nulls (
    new_value for attribute in (
        company_name, legal_form, legal_form_subtype, status_code, vat_number, area_code, address
    )
)
window versions as (partition by registry_code, attribute order by valid_from)
qualify after_absence is not null and old_value is distinct from new_value
