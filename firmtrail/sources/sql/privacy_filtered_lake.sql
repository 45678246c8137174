-- Rows read, kept and dropped per snapshot.
select table_name, source_name, snapshot_id, count(*) as rows_total,
       count(*) filter (is_kept) as rows_kept, rows_total - rows_kept as rows_dropped
from (
    select 'register_rows' as table_name, source_name, snapshot_id,
           ifnull(legal_form, '') <> 'Füüsilisest isikust ettevõtja' as is_kept
    from register_rows
    union all
    select 'tax_rows', source_name, snapshot_id,
           taxpayer_type not in ('', 'Self-employed person', 'Non-resident')
    from tax_rows
    union all select 'report_rows', source_name, snapshot_id, true from report_rows
    union all select 'element_rows', source_name, snapshot_id, true from element_rows
)
group by table_name, source_name, snapshot_id
