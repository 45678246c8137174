-- Walk each chain one link at a time, until it ends or an id comes up again.
-- uses: reports_typed, elements_typed
with recursive links as (
    from (
        select distinct on (report_id) report_id, filled_report_id from reports_typed
        order by retrieved_at desc, source_name desc, snapshot_id desc, source_row desc
    )
    where filled_report_id is not null
),
walks (report_id, reached, n_hops, passed) as (
    select report_id, filled_report_id, 1, [report_id] from links
    union all
    select walks.report_id, filled_report_id, n_hops + 1, list_append(passed, reached)
    from walks join links on links.report_id = reached
    where not list_contains(passed, reached)
)
select report_id,
       if(bool_or(loops), null, max_by(reached, hops)) as root_report_id,
       if(bool_or(loops), null, max(hops)) as n_hops,
       bool_or(loops) as is_cyclic,
       min_by(reached, hops) filter (holds) as holder_report_id
from (
    select report_id, reached, n_hops as hops, list_contains(passed, reached) as loops,
           reached in (select e.report_id from elements_typed e) as holds
    from walks
)
group by report_id
