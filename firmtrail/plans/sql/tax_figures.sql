-- One row per published figure and release, null figures included.
-- uses: tax_quarters_all_releases
select registry_code, taxpayer_type, tax_year, quarter, year_quarter, release_date,
       unnest(['state_taxes', 'labour_taxes', 'turnover', 'employees']) as metric,
       unnest([state_taxes, labour_taxes, turnover, employees]) as value
from tax_quarters_all_releases
where is_published
