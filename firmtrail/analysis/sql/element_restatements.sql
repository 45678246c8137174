-- The figures of each release of a report beside those of its release before.
-- uses: elements_typed
with figures as (
    select report_id, element_code, retrieved_at,
           dense_rank() over (partition by report_id order by retrieved_at) as step,
           if(count(distinct value) = 1, max(value), null) as agreed
    from elements_typed where statement_name <> 'PDF'
    group by report_id, element_code, retrieved_at
),
steps as (
    select report_id, step, retrieved_at,
           lag(retrieved_at) over (partition by report_id order by step) as previous_retrieved_at
    from (select distinct report_id, step, retrieved_at from figures)
)
select report_id, element_code, previous_retrieved_at, retrieved_at,
       if(was_there is null, 'added', if(is_there is null, 'removed', 'changed')) as change_kind,
       previous_value, value, (value::decimal(19, 2) - previous_value)::decimal(19, 2) as delta
from (select report_id, element_code, step, agreed as value, true as is_there from figures)
full join (
    select report_id, element_code, step + 1 as step, agreed as previous_value, true as was_there
    from figures
) using (report_id, element_code, step)
join steps using (report_id, step)
where step > 1 and (change_kind <> 'changed' or value is distinct from previous_value)
