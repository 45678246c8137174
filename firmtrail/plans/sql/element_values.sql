-- The copies of each figure in its report's newest release, resolved.
-- uses: elements_typed
select report_id as element_report_id, element_code,
       min(element_label) as element_label, min(file_fiscal_year) as file_fiscal_year,
       if(count(distinct e.value) = 1, max(e.value), null) as value,
       if(count(distinct e.value) > 1, 'conflict', if(count(*) > 1, 'identical_copies', 'single'))
           as resolution,
       count(*) as n_rows, min(e.value) as min_value, max(e.value) as max_value,
       min(statement_name) as first_statement_name, max(statement_name) as last_statement_name,
       min(snapshot_id) as snapshot_id
from (
    select * from elements_typed
    where statement_name <> 'PDF'
    qualify rank() over (partition by report_id order by retrieved_at desc) = 1
) e
group by report_id, element_code
