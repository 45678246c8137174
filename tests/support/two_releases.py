"""Two releases of source files for six synthetic companies, each covering one test scenario."""

from firmtrail.sources.families import (
    ELEMENTS,
    NATURAL_PERSON_FORM,
    REGISTER,
    REPORTS,
    TAX,
)
from tests.support.made_up import make_download_row, make_source_file

REVISED_CODE = "10000001"
LIQUIDATING_CODE = "10000002"
REFILED_CODE = "10000003"
CONFLICTING_CODE = "10000004"
CLOSED_CODE = "10000006"
LEADING_ZERO_CODE = "01234567"
LOCATIONS_BY_CODE = {
    REVISED_CODE: "Harju ( Tallinn )",
    LIQUIDATING_CODE: "Tartu ( Tartu linn )",
    REFILED_CODE: "Harju ( Tallinn )",
    CONFLICTING_CODE: "Pärnu ( Pärnu linn )",
    CLOSED_CODE: "Harju ( Tallinn )",
    LEADING_ZERO_CODE: "Harju ( Rae vald )",
}
# A fictional natural person whose data must not appear downstream of the raw store.
PERSON_NAME = "Mari Näidis"


def size(code, year):
    return int(code[-2:]) * 10 + (year - 2022) * 3


def make_register_file(is_later):
    records = [
        {
            "registry_code": code,
            "company_name": f"Firm {code}",
            "legal_form": "Osaühing",
            "status_code": "L" if is_later and code == LIQUIDATING_CODE else "R",
        }
        for code in LOCATIONS_BY_CODE
        if not (is_later and code == CLOSED_CODE)
    ]
    person = {
        "registry_code": "30000001",
        "company_name": PERSON_NAME,
        "legal_form": NATURAL_PERSON_FORM,
    }
    return make_source_file(REGISTER, [*records, person])


def tax_record(code, year, is_later):
    record = {
        "data_date": "10.07.2026" if is_later else "10.04.2026",
        "registry_code": code,
        "taxpayer_type": "Company",
        "county_text": LOCATIONS_BY_CODE[code],
        "activity_name": "BUILDING",
        "tax_year": year,
    }
    for quarter in range(1, 5) if year < 2026 else range(1, 3 if is_later else 2):
        record[f"turnover_q{quarter}"] = size(code, year) * 1000 + quarter * 100
        record[f"labour_taxes_q{quarter}"] = size(code, year) * 30
        record[f"employees_q{quarter}"] = size(code, year)
    if is_later and (code, year) == (REVISED_CODE, 2026):
        record["turnover_q1"] += 555
    return record | ({"employees_q2": None} if code == LEADING_ZERO_CODE else {})


def make_tax_file(years, is_later):
    codes = [
        code for code in LOCATIONS_BY_CODE if not (is_later and code == CLOSED_CODE)
    ]
    records = [tax_record(code, year, is_later) for code in codes for year in years]
    person = {
        "registry_code": "3",
        "taxpayer_name": PERSON_NAME,
        "taxpayer_type": "Self-employed person",
    }
    return make_source_file(TAX, [*records, records[0] | person])


def make_report_file():
    records = [
        {
            "report_id": f"R{code}",
            "filled_report_id": f"F{code}" if code == REFILED_CODE else None,
            "registry_code": code,
            "legal_form_short": "OÜ",
            "company_status_name": "Kustutatud" if code == CLOSED_CODE else "Listed",
            "fiscal_year": 2025,
            "period_start": "01.01.2025",
            "period_end": "31.12.2025",
        }
        for code in LOCATIONS_BY_CODE
    ]
    return make_source_file(
        REPORTS, [*records, records[0] | {"fiscal_year": "2024/25"}]
    )


def make_element_file():
    figures = [
        (code, "Revenue", size(code, 2025) * 4000)
        for code in LOCATIONS_BY_CODE
        if code != CLOSED_CODE
    ]
    figures += [
        (CONFLICTING_CODE, "CurrentLiabilities", 0),
        (CONFLICTING_CODE, "CurrentLiabilities", 99),
    ]
    records = [
        {
            "report_id": f"F{code}" if code == REFILED_CODE else f"R{code}",
            "statement_name": "Results",
            "element_code": element_code,
            "value_text": value,
        }
        for code, element_code, value in figures
    ]
    return make_source_file(ELEMENTS, records)


def downloads(is_later):
    files = {
        "register_all": make_register_file(is_later),
        "tax_current_all": make_tax_file([2025, 2026], is_later),
        "tax_history_all": make_tax_file([2022, 2023, 2024], is_later),
        "reports_all": make_report_file(),
        "elements_all_2025": make_element_file(),
    }
    download_date = "2026-07-11" if is_later else "2026-04-11"
    return [
        make_download_row(
            index + 10 * is_later, source_name, f"{download_date} 06:00", content
        )
        for index, (source_name, content) in enumerate(files.items())
    ]
