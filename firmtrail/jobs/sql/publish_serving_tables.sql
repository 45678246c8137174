-- The size of each served table.
-- uses: company_quarter_facts, annual_fundamentals, company_dimension, company_history
-- uses: sector_region_quarter, sector_fundamentals_year, tax_vs_annual_report
-- uses: register_join_coverage, revisions_summary, data_quality_counts, snapshot_catalogue
select if(table_name = 'sections', 'reference', 'marts') as layer, *
from (
    select 'company_quarter_facts', count(*), 26 from company_quarter_facts
    union all select 'annual_fundamentals', count(*), 35 from annual_fundamentals
    union all select 'company_dimension', count(*), 18 from company_dimension
    union all select 'company_history', count(*), 17 from company_history
    union all select 'sector_region_quarter', count(*), 27 from sector_region_quarter
    union all select 'sector_fundamentals_year', count(*), 15 from sector_fundamentals_year
    union all select 'tax_vs_annual_report', count(*), 14 from tax_vs_annual_report
    union all select 'register_join_coverage', count(*), 6 from register_join_coverage
    union all select 'revisions_summary', count(*), 9 from revisions_summary
    union all select 'data_quality_ledger', count(*), 7 from data_quality_counts
    union all select 'snapshot_catalogue', count(*), 15 from snapshot_catalogue
    union all select 'sections', count(*), 3 from sections
) sizes (table_name, n_rows, n_columns)
