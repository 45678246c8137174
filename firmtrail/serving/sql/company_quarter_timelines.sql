-- Each company's quarters, numbered from its oldest.
-- uses: company_quarter_facts
select registry_code,
       (rank() over (partition by registry_code order by quarter_end_date))::integer
           as sort_position,
       year_quarter, tax_year || ' Q' || quarter as quarter_label,
       employees, turnover, labour_taxes, state_taxes, is_in_latest_release, section_code,
       region_group
from company_quarter_facts
