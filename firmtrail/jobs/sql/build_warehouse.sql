-- The size of each stored model, and whether the checks let the build be published.
-- uses: tax_quarters_all_releases, tax_quarters_latest, tax_revisions, release_attributes
-- uses: company_history, reports_latest, element_values, report_link_coverage
-- uses: publish_serving_tables, model_checks
select *, (select bool_and(passed) from model_checks) as is_published
from (
    select layer, table_name, n_rows from publish_serving_tables
    union all
    select 'intermediate', *
    from (
        select 'tax_quarters_all_releases', count(*) from tax_quarters_all_releases
        union all select 'tax_quarters_latest', count(*) from tax_quarters_latest
        union all select 'tax_revisions', count(*) from tax_revisions
        union all select 'release_attributes', count(*) from release_attributes
        union all select 'company_history', count(*) from company_history
        union all select 'reports_latest', count(*) from reports_latest
        union all select 'element_values', count(*) from element_values
        union all select 'report_link_coverage', count(*) from report_link_coverage
    )
)
