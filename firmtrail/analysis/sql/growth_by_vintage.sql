-- For each release date, the latest figures up to it, and growth within those.
-- uses: tax_figures, tax_quarters_all_releases
with known as (
    from (
        select distinct on (vintage_date, registry_code, year_quarter, metric) *
        from (select distinct release_date as vintage_date from tax_quarters_all_releases)
        join tax_figures on release_date <= vintage_date
        order by release_date desc
    )
    where taxpayer_type = 'Company' and metric <> 'state_taxes'
)
select later.vintage_date, later.year_quarter, later.metric,
       sum(later.value)::bigint as total,
       count(later.value - earlier.value) as n_matched,
       sum(later.value + 0 * earlier.value) / nullif(sum(earlier.value + 0 * later.value), 0) - 1
           as yoy_growth
from known later
left join known earlier
  on earlier.vintage_date = later.vintage_date and earlier.registry_code = later.registry_code
 and earlier.metric = later.metric and earlier.year_quarter = later.year_quarter - 10
group by all
