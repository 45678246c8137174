-- The rows of each table whose code some record gives to a natural person or a non-resident.
-- uses: tax_quarters_all_releases, tax_quarters_latest, tax_revisions, release_attributes
-- uses: company_history, reports_latest, report_link_coverage, company_quarter_facts
-- uses: annual_fundamentals, company_dimension, tax_vs_annual_report, register_join_coverage
select layer, table_name, len(codes) as n_rows, len(found) as n_private_rows,
       len(list_distinct(found)) as n_private_codes,
       if(layer = 'input', null, len(found) = 0) as passed
from (
    select layer, table_name, coalesce(listed, []) as codes,
           [trim(code, ' ') for code in codes if list_contains(private, trim(code, ' '))] as found
    from (
        select 'input', 'register_rows', list(registry_code) from register_rows
        union all select 'input', 'tax_rows', list(registry_code) from tax_rows
        union all select 'input', 'report_rows', list(registry_code) from report_rows
        union all select 'lake', 'register_rows', list(registry_code) from register_rows
            where legal_form is distinct from 'Füüsilisest isikust ettevõtja'
        union all select 'lake', 'tax_rows', list(registry_code) from tax_rows
            where taxpayer_type not in ('', 'Self-employed person', 'Non-resident')
        union all select 'lake', 'report_rows', list(registry_code) from report_rows
        union all select 'intermediate', 'tax_quarters_all_releases', list(registry_code)
            from tax_quarters_all_releases
        union all select 'intermediate', 'tax_quarters_latest', list(registry_code)
            from tax_quarters_latest
        union all select 'intermediate', 'tax_revisions', list(registry_code) from tax_revisions
        union all select 'intermediate', 'release_attributes', list(registry_code)
            from release_attributes
        union all select 'intermediate', 'company_history', list(registry_code) from company_history
        union all select 'intermediate', 'reports_latest', list(registry_code) from reports_latest
        union all select 'intermediate', 'report_link_coverage', list(registry_code)
            from report_link_coverage
        union all select 'marts', 'company_quarter_facts', list(registry_code)
            from company_quarter_facts
        union all select 'marts', 'annual_fundamentals', list(registry_code)
            from annual_fundamentals
        union all select 'marts', 'company_dimension', list(registry_code) from company_dimension
        union all select 'marts', 'company_history', list(registry_code) from company_history
        union all select 'marts', 'tax_vs_annual_report', list(registry_code)
            from tax_vs_annual_report
        union all select 'marts', 'register_join_coverage', list(registry_code)
            from register_join_coverage
    ) audited (layer, table_name, listed), (
        select list(distinct nullif(trim(registry_code, ' '), ''))
        from (
            select registry_code from register_rows
            where legal_form = 'Füüsilisest isikust ettevõtja'
            union all select registry_code from tax_rows
            where taxpayer_type in ('Self-employed person', 'Non-resident')
        )
    ) persons (private)
)
