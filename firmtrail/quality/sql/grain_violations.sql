-- Keys that several typed rows hold.
-- uses: tax_years_typed, register_typed, reports_typed
select *, count(*) as n_rows
from (
    select 'taxpayer_year', registry_code, tax_year, release_date, source_name, null
    from tax_years_typed
    union all
    select 'register_entity', registry_code, null, null, null, snapshot_id from register_typed
    union all select 'report', report_id, null, null, null, snapshot_id from reports_typed
    union all
    select 'company_year', registry_code, fiscal_year, null, null, snapshot_id from reports_typed
) keys (grain, entity_id, key_year, release_date, source_name, snapshot_id)
group by all
having n_rows >= 2
