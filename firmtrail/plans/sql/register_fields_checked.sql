-- Each checked field of each register row that passes the privacy filter, and whether it is valid.
select source_name, snapshot_id, source_row, column_name, raw_text,
       coalesce(case column_name
           when 'registry_code' then raw_text is not null
           when 'snapshot_id' then regexp_matches(raw_text, '^\d{4}-\d\d-\d\d')
               and year(try_cast(raw_text[:10] as date)) >= 1
           else raw_text is null or regexp_full_match(raw_text, '\d\d?\.\d\d?\.\d{4}')
               and year(try_strptime(raw_text, '%d.%m.%Y')) >= 1
       end, false) as is_valid
from (
    select source_name, snapshot_id, source_row,
           unnest(['registry_code', 'first_entry_date', 'snapshot_id']) as column_name,
           unnest([registry_code, first_entry_date, snapshot_id]) as given
    from register_rows
    where coalesce(legal_form, '') <> 'Füüsilisest isikust ettevõtja'
), lateral (select nullif(given, '') as raw_text)
