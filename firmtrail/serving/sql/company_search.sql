-- The best fifty matches of each of three search terms.
-- uses: company_dimension
select term,
       (row_number() over (
           partition by term order by not is_in_register_now, company_name nulls last, registry_code
       ))::integer as sort_position,
       registry_code, company_name, legal_form, status_name, section_code, region_group,
       is_in_register_now
from company_dimension
join unnest(['VÄR', 'tor%cargo', '44200017']) terms (term)
  on registry_code = term or lower(company_name) like concat('%', lower(term), '%')
qualify sort_position <= 50
