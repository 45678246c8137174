-- Reports and element rows side by side, losing neither.
-- uses: reports_latest, elements_typed
select coalesce(r.element_report_id, e.report_id) as element_report_id, r.report_id, registry_code,
       coalesce(r.fiscal_year, min(file_fiscal_year)) as fiscal_year,
       count(e.report_id) as n_element_rows,
       count(*) filter (statement_name = 'PDF') as n_pdf_rows,
       if(registry_code is null, 'elements_without_report',
          case n_element_rows
              when 0 then 'report_without_elements'
              when n_pdf_rows then 'pdf_elements_only'
              else 'linked'
          end) as link_status
from reports_latest r
full join elements_typed e on e.report_id = r.element_report_id
group by 1, r.report_id, registry_code, r.fiscal_year
