-- The age of each feed's newest row on 2026-09-24 at 09:00.
select table_name, feed, max(retrieved_at) as last_retrieved_at,
       epoch(timestamp '2026-09-24 09:00' - last_retrieved_at) / 86400 as age_days,
       count(distinct (source_name, snapshot_id)) as n_snapshots, warn_days, error_days,
       if(age_days > error_days, 'error', if(age_days > warn_days, 'warn', 'ok')) as freshness
from (
    select 'register_rows', 'register_rows', 2, 4, source_name, snapshot_id, retrieved_at
    from register_rows
    union all
    select 'tax_rows', source_name, 100, 120, source_name, snapshot_id, retrieved_at from tax_rows
    union all
    select 'report_rows', 'report_rows', 40, 70, source_name, snapshot_id, retrieved_at
    from report_rows
    union all
    select 'element_rows', 'element_rows', 40, 70, source_name, snapshot_id, retrieved_at
    from element_rows
) feeds (table_name, feed, warn_days, error_days)
group by table_name, feed, warn_days, error_days
