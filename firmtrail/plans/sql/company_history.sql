-- Lay out every company on every date since its first sighting, and cut where anything differs.
-- uses: register_typed
with listed as (
    select distinct on (registry_code, snapshot_date) *
    from register_typed
    semi join (
        select source_name, max(snapshot_id) as snapshot_id
        from register_typed group by source_name, snapshot_date
    ) using (source_name, snapshot_id)
    order by retrieved_at desc, source_name desc, source_row desc
),
grid as (
    select c.registry_code, d.day, l.source_row is not null as is_present,
           [is_present::varchar, company_name, legal_form, legal_form_subtype, status_code,
            vat_number, area_code, address] as state
    from (select registry_code, min(snapshot_date) as since from listed group by all) c
    join (select distinct snapshot_date as day from listed) d on d.day >= c.since
    left join listed l on l.registry_code = c.registry_code and l.snapshot_date = d.day
),
runs as (
    select registry_code, version_number, is_present,
           min(day) as valid_from, count(*) as n_days, max(last_listed) as last_listed
    from (
        select *, (count(*) filter (is_cut) over by_day)::integer as version_number,
               max(day) filter (is_present) over by_day as last_listed
        from (
            select *, state is distinct from
                      lag(state) over (partition by registry_code order by day) as is_cut
            from grid
        )
        window by_day as (partition by registry_code order by day)
    )
    group by all
)
select r.registry_code, r.version_number, r.valid_from, following.valid_from as valid_to,
       following.valid_from is null as is_current, r.is_present,
       company_name, legal_form, legal_form_subtype,
       if(r.is_present, status_code, null) as status_code,
       if(r.is_present, status_name, 'Absent from register snapshot') as status_name,
       if(r.is_present, columns('^(vat_number|area_code|area_name|county|address)$'), null) as "\1",
       if(r.is_present, r.n_days, 0) as n_snapshots_observed
from runs r
join listed l on l.registry_code = r.registry_code and l.snapshot_date = r.last_listed
left join runs following
  on following.registry_code = r.registry_code and following.version_number = r.version_number + 1
