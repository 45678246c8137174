-- Distinct checks per source and week.
-- uses: checks_typed
select source_name, date_trunc('week', checked_at)::date as week_start, count(*) as n_checks,
       count(*) filter (check_result = 'new') as n_new,
       count(*) filter (check_result = 'unchanged') as n_unchanged,
       ifnull(sum(try_cast(regexp_extract(size_bytes, '^\d+$') as bigint))
              filter (check_result = 'new'), 0)::bigint as new_bytes,
       max(checked_at) as last_checked_at
from checks_typed
where checked_at is not null
group by all
