-- The columns of the resolved report figures that the stream keeps.
-- uses: element_values
select element_report_id, element_code, value, resolution, n_rows, min_value, max_value
from element_values
