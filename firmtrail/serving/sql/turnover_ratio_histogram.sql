-- Companies per twentieth of turnover over revenue, compared exactly by multiplying out.
-- uses: tax_vs_annual_report
select bin::integer as bin_number, (bin - 1) / 20 as bin_from, bin / 20 as bin_to,
       count(twentieths) as n_companies
from range(1, 61) bins (bin)
left join (
    select tax_turnover_4q::hugeint * 2000 as twentieths,
           (ar_revenue::decimal(30, 2) * 100)::hugeint as cents
    from tax_vs_annual_report
    where fiscal_year + 1 = (select max(fiscal_year) from tax_vs_annual_report)
      and ar_revenue > 0 and tax_turnover_4q > 0 and turnover_to_revenue_ratio <= 3
) on twentieths >= (bin - 1) * cents and (twentieths < bin * cents or bin = 60)
group by bin
