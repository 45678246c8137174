-- Every value that fails strict typing.
-- uses: register_fields_checked, tax_fields_checked, report_fields_checked, element_fields_checked
select * exclude (is_valid), if(raw_text is null, 'missing', 'malformed') as reason
from (
    select 'register_rows' as table_name, * from register_fields_checked
    union all select 'tax_rows', * from tax_fields_checked
    union all select 'report_rows', * from report_fields_checked
    union all select 'element_rows', * from element_fields_checked
)
where not is_valid
