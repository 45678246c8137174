-- Changes of sector or region from one of a company's releases to its next.
-- uses: release_attributes
select release_date, dimension, from_value, to_value, count(*) as n_companies
from (
    select *, lag(to_value) over (partition by registry_code, dimension order by release_date)
              as from_value
    from (
        select registry_code, release_date, unnest(['section', 'region']) as dimension,
               unnest([ifnull(section_code, '?'), region_group]) as to_value
        from release_attributes where taxpayer_type = 'Company'
    )
)
where from_value <> to_value
group by all
