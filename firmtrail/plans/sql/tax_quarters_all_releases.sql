-- Four quarters for the one row that counts per taxpayer, year and release.
-- uses: tax_years_typed
select registry_code, taxpayer_type, tax_year, quarter,
       10 * tax_year + quarter as year_quarter,
       make_date(tax_year, 3 * quarter, [31, 30, 30, 31][quarter]) as quarter_end_date,
       release_date,
       release_date > quarter_end_date as is_published,
       [state_taxes_q1, state_taxes_q2, state_taxes_q3, state_taxes_q4][quarter] as state_taxes,
       [labour_taxes_q1, labour_taxes_q2, labour_taxes_q3, labour_taxes_q4][quarter]
           as labour_taxes,
       [turnover_q1, turnover_q2, turnover_q3, turnover_q4][quarter] as turnover,
       [employees_q1, employees_q2, employees_q3, employees_q4][quarter] as employees,
       list_count([state_taxes, labour_taxes, turnover, employees]) > 0 as has_any_value,
       source_name, snapshot_id, source_row, retrieved_at
from (
    select *, unnest([1, 2, 3, 4]) as quarter
    from (
        select distinct on (registry_code, tax_year, release_date) *
        from tax_years_typed
        order by retrieved_at desc, source_name desc, snapshot_id desc, source_row desc
    )
)
