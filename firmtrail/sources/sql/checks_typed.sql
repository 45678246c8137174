-- The distinct rows of the check log, each with its time if that is valid.
select distinct *,
       try_strptime(regexp_extract(checked_at_utc, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                    '%Y-%m-%dT%H:%M:%SZ') as checked_at
from check_log
