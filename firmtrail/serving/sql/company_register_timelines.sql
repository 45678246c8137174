-- Each company's register versions, numbered from its oldest.
-- uses: company_history
select registry_code, version_number as sort_position, valid_from, valid_to, is_present,
       company_name, legal_form, status_name, area_name
from company_history
