-- The manifest with its text converted wherever it has the exact expected form.
select local_path, source_name, url,
       nullif(string_split(local_path, '/')[3], '') as snapshot_id,
       try_strptime(regexp_extract(retrieved_at_utc, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                    '%Y-%m-%dT%H:%M:%SZ') as retrieved_at,
       try_strptime(regexp_extract(last_modified_utc, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                    '%Y-%m-%dT%H:%M:%SZ') as publisher_last_modified_at,
       try_cast(regexp_extract(cutoff_date, '^\d{4}-\d\d-\d\d$') as date) as cutoff_date,
       try_cast(regexp_extract(size_bytes, '^\d+$') as bigint) as size_bytes,
       sha256
from manifest
