-- The two ages of each source on 2026-09-24 at 09:00, against its family's limits.
-- uses: manifest_typed, checks_typed
select source_name, last_checked, last_content,
       round(epoch(timestamp '2026-09-24 09:00' - last_checked) / 8640) / 10 as check_age_days,
       round(epoch(timestamp '2026-09-24 09:00' - last_content) / 8640) / 10 as content_age_days,
       warn_days, error_days,
       case when check_age_days <= warn_days and content_age_days <= warn_days then 'ok'
            when check_age_days <= error_days and content_age_days <= error_days then 'warn'
            else 'error' end as freshness
from (
    select source_name, max(ifnull(checked_at, retrieved_at)) as last_checked,
           max(ifnull(publisher_last_modified_at, retrieved_at)) as last_content
    from (from manifest_typed union all by name from checks_typed)
    group by source_name
)
left join (
    values ('register_', 2, 4), ('tax_', 100, 120), ('reports_', 40, 70), ('elements_', 40, 70)
) limits (prefix, warn_days, error_days) on starts_with(source_name, prefix)
