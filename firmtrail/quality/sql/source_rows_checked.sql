-- Each source row under each check whose scope it is in, and whether it passes.
-- uses: tax_years_typed
select entry.key as check_name, table_name, source_name, snapshot_id, source_row,
       entry.value as passes
from (
    select 'tax_rows' as table_name, source_name, snapshot_id, source_row, unnest(map_entries(map {
        'company_code_format':
            if(taxpayer_type = 'Company', regexp_full_match(registry_code, '\d{8}'), null),
        'type_accepted': taxpayer_type in (
            'Company', 'Non-profit association', 'Foundation', 'Government or state authority',
            'International organisation located in Estonia'),
        'activity_known': if(activity_name is null, null, section_code is not null),
        'county_parsed': county_text is null or county || municipality is not null,
        'taxes_not_negative': ifnull(least_tax, 0) >= 0,
        'employees_not_negative': ifnull(least_heads, 0) >= 0,
        'unpublished_quarters_empty': not (
            n_in_1 > 0 and release_date <= make_date(tax_year, 3, 31)
            or n_in_2 > 0 and release_date <= make_date(tax_year, 6, 30)
            or n_in_3 > 0 and release_date <= make_date(tax_year, 9, 30)
            or n_in_4 > 0 and release_date <= make_date(tax_year, 12, 31))
    })) as entry
    from (
        select *,
               least(*columns('_taxes_q')) as least_tax,
               least(*columns('employees_q')) as least_heads,
               list_count([*columns('_q1')]) as n_in_1, list_count([*columns('_q2')]) as n_in_2,
               list_count([*columns('_q3')]) as n_in_3, list_count([*columns('_q4')]) as n_in_4
        from tax_years_typed
    )
    left join sections using (activity_name)
    union all
    select 'register_rows', source_name, snapshot_id, source_row, unnest(map_entries(map {
        'register_code_filled': ifnull(registry_code, '') <> '',
        'legal_form_filled': ifnull(legal_form, '') <> '',
        'status_accepted': ifnull(status_code, '') in ('', 'R', 'L', 'N')
    }))
    from register_rows where ifnull(legal_form, '') <> 'Füüsilisest isikust ettevõtja'
    union all
    select 'report_rows', source_name, snapshot_id, source_row, unnest(map_entries(map {
        'element_report_id_filled': concat(report_id, filled_report_id) <> '',
        'fiscal_year_filled': ifnull(fiscal_year, '') <> ''
    }))
    from report_rows
    union all
    select 'element_rows', source_name, snapshot_id, source_row, unnest(map_entries(map {
        'report_id_filled': ifnull(report_id, '') <> '',
        'value_filled': ifnull(value_text, '') <> '',
        'value_format': regexp_full_match(ifnull(value_text, ''), '-?\d+(\.\d\d?)?'),
        'element_code_filled':
            if(statement_name not in ('', 'PDF'), ifnull(element_code, '') <> '', null)
    }))
    from element_rows
)
where entry.value is not null
