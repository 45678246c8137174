-- The quarters of the growth mart.
-- uses: sector_region_quarter
select year_quarter, tax_year || ' Q' || quarter as quarter_label, quarter_end_date,
       sum(n_matched_yoy_employees) > 0 as has_growth
from sector_region_quarter
group by all
