-- Companies' revisions, counted and summed per pair of releases.
-- uses: tax_revisions
select previous_release_date, release_date, tax_year, quarter, metric, revision_kind,
       count(*) as n_revisions,
       sum(delta)::bigint as net_delta,
       sum(abs(delta))::bigint as gross_delta
from tax_revisions
where taxpayer_type = 'Company'
group by all
