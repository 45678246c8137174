-- Under which ids the reports that refer to another one have element rows.
-- uses: reports_latest, elements_typed
select fiscal_year, count(*) as n_reports, count(placement) as n_referring,
       count(*) filter (placement = [true, false]) as n_under_filled_only,
       count(*) filter (placement = [false, true]) as n_under_own_only,
       count(*) filter (placement = [true, true]) as n_under_both,
       count(*) filter (placement = [false, false]) as n_under_neither
from (
    select fiscal_year, if(filled_report_id <> report_id, [
               filled_report_id in (select e.report_id from elements_typed e),
               report_id in (select e.report_id from elements_typed e)
           ], null) as placement
    from reports_latest
)
group by fiscal_year
