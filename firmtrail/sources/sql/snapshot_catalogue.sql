-- Every manifest row with the conversion of the same content.
-- uses: manifest_typed
select manifest_typed.*, sha256[:12] as sha256_short,
       try_cast(regexp_extract(columns('^(rows_.*)$'), '^\d+$') as bigint) as "\1",
       try_strptime(regexp_extract(converted_at_utc, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                    '%Y-%m-%dT%H:%M:%SZ') as converted_at,
       converter_version is not null as is_converted
from manifest_typed
left join conversion_log using (source_name, snapshot_id, sha256)
