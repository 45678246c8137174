-- The ledger's numbers, without its wording: each rule's rows, marked if the rule touched them.
-- uses: privacy_filtered_lake, tax_quarters_all_releases, tax_quarters_latest, tax_revisions
-- uses: report_link_coverage, element_values, register_join_coverage
with companies as (from tax_quarters_latest where taxpayer_type = 'Company'),
reports as (from report_link_coverage where report_id is not null),
marks (rule_number, touched, counted) as (
    select 1, rows_dropped, rows_total from privacy_filtered_lake
        where table_name in ('register_rows', 'tax_rows')
    union all select 2, not is_published, 1 from tax_quarters_all_releases
    union all select 3, not has_any_value, 1 from companies
    union all select 4, employees is null, 1 from companies
    union all select 5, turnover < 0, 1 from companies where turnover is not null
    union all select 6, not is_in_latest_release, 1 from companies
    union all select 7, 0, 1 from companies
    union all select 7, 1, 0 from tax_revisions
    union all select 8, n_pdf_rows, n_element_rows from report_link_coverage
    union all select 9, resolution = 'identical_copies', 1 from element_values
    union all select 10, resolution = 'conflict', 1 from element_values
    union all select 11, link_status = 'report_without_elements', 1 from reports
    union all select 12, link_status = 'pdf_elements_only', 1 from reports
    union all select 13, link_status = 'elements_without_report', 1 from report_link_coverage
    union all select 14, not is_matched, 1 from register_join_coverage
    union all select unnest(range(1, 15))::integer, 0, 0
)
select rule_number,
       case when rule_number = 1 then 'ingestion' when rule_number <= 7 then 'tax'
            when rule_number <= 13 then 'annual_reports' else 'join' end as area,
       sum(touched)::bigint as affected,
       sum(counted)::bigint as out_of,
       affected / nullif(out_of, 0) as share
from marks
group by rule_number
