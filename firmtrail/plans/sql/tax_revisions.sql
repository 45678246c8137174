-- Figures that differ from the same figure in the release before.
-- uses: tax_figures
select later.registry_code, later.taxpayer_type, later.tax_year, later.quarter, later.metric,
       earlier.release_date as previous_release_date, later.release_date,
       earlier.value as previous_value, later.value,
       if(later.value is null, 'value_to_null',
          if(earlier.value is null, 'null_to_value', 'changed')) as revision_kind,
       later.value - earlier.value as delta
from tax_figures later
asof join tax_figures earlier
  on later.registry_code = earlier.registry_code and later.year_quarter = earlier.year_quarter
 and later.metric = earlier.metric and later.release_date > earlier.release_date
where [later.value] <> [earlier.value]
