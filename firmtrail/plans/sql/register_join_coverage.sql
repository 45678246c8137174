-- Whether the register lists each taxed company, and why not.
-- uses: tax_quarters_latest, company_history, reports_latest
select *,
       case
           when is_matched then 'matched'
           when registry_code in (select h.registry_code from company_history h)
               then 'left register after first snapshot'
           when status_in_report_file is null then 'no register or report record'
           when status_in_report_file = 'Kustutatud' then 'deleted (per annual-report file)'
           when status_in_report_file in ('Likvideerimisel', 'Pankrotis')
               then 'liquidation/bankruptcy (per annual-report file)'
           else 'registered per report file, missing from basic data'
       end as match_reason
from (
    select registry_code,
           max(value_release_date) as last_release_date,
           max(if(has_any_value, year_quarter, null)) as last_reporting_year_quarter,
           registry_code in (
               select h.registry_code from company_history h where is_current and is_present
           ) as is_matched,
           (select company_status_name from reports_latest r
            where r.registry_code = t.registry_code and company_status_name is not null
            order by fiscal_year desc limit 1) as status_in_report_file
    from tax_quarters_latest t
    where taxpayer_type = 'Company'
    group by registry_code
)
