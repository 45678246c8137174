"""Small synthetic input tables with a high rate of every kind of data quality issue.

Values are drawn from small pools, so duplicate keys, conflicting rows and tied dates are frequent.
The corrupt files and malformed strings are intentional.
"""

import random
from datetime import datetime, timedelta

from firmtrail.plans.facts import FIGURE_CODES
from firmtrail.sources.families import (
    ELEMENTS,
    NATURAL_PERSON_FORM,
    REGISTER,
    REPORTS,
    TAX,
    TAX_FIGURES,
)
from tests.support import made_up

CODES = [f"0{number}" for number in range(1000000, 1000022)] + [
    "44200017",
    " 1000001",
    "A'B",
]
REPORT_IDS = [f"0{number}" for number in range(70)]
NAMES = [
    "Värvi OÜ",
    " VÄRAV AS ",
    "Tor & Cargo",
    'Tor "Õun"\ncargo',
    "Жук 星 🌲",
    "a\\b_%",
    "  ",
]
COUNTY_TEXTS = [
    "Harju ( Tallinn )",
    "Harju(Rae vald)",
    " Tartu ( Tartu linn ) ",
    "Tartu ( Elva ( linn )",
    "Harju (  )",
    "( Tallinn )",
    "Harju",
    "Harju ( a ) ( Tallinn )",
    "Harju ( Tallinn )\n",
    "Unknown ( x )",
]
AREA_NAMES = [
    "A, B, Harju maakond",
    "Tartu maakond \t\n",
    "A,  maakond",
    "X Maakond",
    "A maakond, B",
]
BAD_DATES = [
    "31.04.2026",
    "2026-01-10",
    " 1.1.2026",
    "1.1.26",
    "1.1.2026\n",
    "001.1.2026",
    "1.1.0000",
]
BAD_NUMBERS = ["1.0", "+1", " 1", "1e3", "١", "9223372036854775808", "-", "1\n"]
BAD_TIMES = [
    "2026-09-23 10:00:00",
    "2026-02-30T10:00:00Z",
    "2026-09-23T24:00:00Z",
    "2026-9-3T1:00:00Z",
]
REGISTER_SNAPSHOTS = [
    "2025-12-30",
    "2025-12-31",
    "2026-03-08",
    "2026-03-31",
    "2026-03-31T150000Z",
    "2026-04-01",
    "2026-06-30",
    "2026-09-21",
]
RELEASE_DATES = [
    "31.12.2024",
    "10.1.2025",
    "30.06.2025",
    "10.07.2025",
    "14.2.2026",
    "10.04.2026",
]


class MessyDataGenerator(random.Random):
    """Seeded random generator of test records and source files."""

    def pick(self, common_values, edge_cases=(), rate=0.06):
        return self.choice(
            [*edge_cases, None, ""] if self.random() < rate else common_values
        )

    def register_record(self, code):
        company_rng = random.Random(code)

        def pick_mostly_stable(*values):
            return self.pick([company_rng.choice(values)], values)

        return {
            "registry_code": self.pick([code], rate=0.02),
            "company_name": pick_mostly_stable(*NAMES),
            "legal_form": self.pick(["Private"], ["Public", NATURAL_PERSON_FORM], 0.1),
            "legal_form_subtype": pick_mostly_stable(None, "X"),
            "vat_number": pick_mostly_stable(None, "X"),
            "status_code": pick_mostly_stable("R", "L", "N", "r"),
            "status_name": self.pick(["Entered", "Listed"]),
            "first_entry_date": self.pick(["29.2.2020", "01.02.1500"], BAD_DATES),
            "area_code": pick_mostly_stable("0596", "596"),
            "area_name": self.pick(AREA_NAMES),
            "address": pick_mostly_stable("Lane 1\r\nFloor 2", "Lane; 3"),
        }

    def tax_record(self, code, year, release_date):
        figures = {
            name: self.pick(
                ["0", "1", "007", "20", "20", "20", "20", "60"], ["-3"], 0.08
            )
            for name in TAX_FIGURES
        }
        if self.random() < 0.05:
            figures[self.choice(list(figures))] = self.choice(BAD_NUMBERS)
            figures["employees_q4"] = self.choice(["2147483648", "1"])
        activities = [section["activity_name"] for section in made_up.SECTIONS]
        return {
            "data_date": self.pick([release_date], BAD_DATES, 0.03),
            "registry_code": self.pick([code], rate=0.02),
            "taxpayer_name": self.pick(NAMES),
            "taxpayer_type": self.pick(
                ["Company"],
                ["Foundation", "company", "Non-resident", "Self-employed person"],
                0.2,
            ),
            "county_text": self.pick(COUNTY_TEXTS),
            "activity_name": self.pick(
                ["BUILDING"], [*activities, " CARRYING ", "building"], 0.3
            ),
            "tax_year": self.pick(
                [str(year)], ["0999", "25", "2024/25", "999999999"], 0.03
            ),
            **({} if self.random() < 0.05 else figures),
        }

    def report_record(self, code, year):
        return {
            "report_id": self.pick(REPORT_IDS, rate=0.03),
            "filled_report_id": self.pick([None], [*REPORT_IDS, "nowhere"], 0.6),
            "registry_code": self.pick([code], rate=0.03),
            "legal_form_short": self.pick(["OÜ", "AS"], ["oü", "MTÜ"]),
            "company_status_name": self.pick(
                ["Kustutatud", "Pankrotis", "Listed"], rate=0.5
            ),
            "fiscal_year": self.pick([str(year)], ["24"], 0.03),
            "consolidated": self.pick(["Jah", "Ei"], ["jah"], 0.3),
            "audited": self.pick(["Jah", "Ei"], ["JAH"], 0.3),
            "period_start": self.pick([f"1.1.{year}"], [f"1.7.{year}"], 0.15),
            "period_end": self.pick([f"31.12.{year}"], ["30.6.2025"], 0.15),
            "submitted_date": self.pick(["30.06.2026"], BAD_DATES),
            "size_category_selected": self.pick(["Small"]),
        }

    def element_record(self):
        common_codes = [
            "Revenue",
            "LaborExpense",
            FIGURE_CODES["fte_employees"],
            FIGURE_CODES["net_profit"],
        ]
        return {
            "report_id": self.pick(REPORT_IDS[8:], ["orphan"], 0.03),
            "statement_name": self.pick(
                ["Results", "Note; staff", "Ärikasum"], ["PDF", "pdf"], 0.2
            ),
            "element_label": self.pick(["Label", 'a "long", label\n' * 20]),
            "element_code": self.pick(
                common_codes, [*FIGURE_CODES.values(), "revenue", "Revenue "], 0.5
            ),
            "value_text": self.pick(
                ["5", "5.0", "20", "80.00", "0", "-2.5", "1600"],
                ["1.234", "1,5", ".5", "5.", "12345678901234567", "1234567890123.45"],
            ),
        }

    def records(self, family, release_index=0, codes=CODES):
        sampled_codes = [
            code for code in codes for _ in range(self.choice([0, 1, 1, 1, 1, 2]))
        ]
        if family is REGISTER:
            return [
                self.register_record(code)
                for code in sampled_codes
                if code not in CODES[:4]
            ]
        if family is ELEMENTS:
            return [self.element_record() for _ in range(12 * len(codes))]
        pairs = [
            (code, year) for code in sampled_codes for year in (2023, 2024, 2025, 2026)
        ]
        pairs = [pair for pair in pairs if self.random() < 0.7]
        if family is TAX:
            return [
                self.tax_record(
                    *pair, RELEASE_DATES[release_index % len(RELEASE_DATES)]
                )
                for pair in pairs
            ]
        return [self.report_record(*pair) for pair in pairs if pair[0] != CODES[0]]

    def file(self, family, release_index):
        """Generate a source file for the family, with random formatting and occasional corruption."""
        header = self.sample(
            family.fields, len(family.fields) - self.choice([0, 0, 0, 1])
        )
        header += self.sample(
            ["note", "Note", "source_name", "a.b`c"], self.choice([0, 0, 2])
        )
        records = self.records(
            family, release_index, self.sample(CODES, self.choice([0, 5, 5, 5]))
        )
        rows = [
            [record.get(name, self.choice(["", "x"])) for name in header]
            for record in records
        ]
        content = made_up.to_csv_bytes(
            [header, *rows],
            family.delimiter,
            lineterminator=self.choice(["\r\n", "\n", "\r\n\r\n"]),
            quoting=self.choice([0, 1]),
        )
        content = self.choice([b"", b"\xef\xbb\xbf", b"\n"]) + self.choice(
            [content, content.rstrip(b"\r\n")]
        )
        if self.random() < 0.2:
            unnamed_column_csv = family.delimiter.encode() + b"a\n"
            content = self.choice(
                [
                    content + b'\n"open',
                    content + b"\nshort",
                    content + b"\xff",
                    b"",
                    unnamed_column_csv,
                ]
            )
        if family is TAX:
            return content
        valid_zip = made_up.to_zip_bytes(content, folder=self.choice(["", "inner/"]))
        invalid_zips = [
            made_up.to_zip_bytes(content, content),
            made_up.to_zip_bytes(),
            valid_zip[:-30],
            b"<html>Oops</html>",
        ]
        return self.choice(invalid_zips) if self.random() < 0.15 else valid_zip

    def page(self, page_id):
        prefixes = [
            "/files",
            "../up",
            "./a/../b",
            "new",
            "//cdn.example",
            "https://m.example/x",
        ]
        names = [
            "1.reports",
            "4.2024_elements",
            "4.2025_elements",
            "1.Reports",
            "11.reports",
        ]
        tax_names = ["current.csv", "history.csv", "history.CSV"]
        dates = [
            "31072026",
            "31082026",
            "31082026_0",
            "01092026_12",
            "31092026",
            "3108202",
        ]
        links = [
            f"{self.choice(prefixes)}/{self.choice(names)}_until_{self.choice(dates)}"
            + self.choice([".zip", ".zip", ".zip", ".zip.sig"])
            for _ in range(self.choice([0, 2, 15]))
        ] + [
            f"{self.choice(prefixes)}/tax_{self.choice(tax_names)}"
            for _ in range(self.choice([0, 1, 6]))
        ]
        html = "\n".join(
            self.choice(['<a href="{}">'] * 5 + ["<a href='{}'>"]).format(link)
            for link in links
        )
        return {
            "page_id": page_id,
            "page_kind": self.choice(["reports", "reports", "tax", "other"]),
            "page_url": "https://open.example"
            + self.choice(["", "/en/data/", "/en/d?next=/a/b#c"]),
            "fetched_at": datetime(2026, 9, 24),
            "html": self.pick([html]),
        }


def tables(seed: int) -> dict[str, list[dict]]:
    generator = MessyDataGenerator(seed)
    rows_by_table = _generate_parsed_tables(generator) | _generate_file_tables(
        generator
    )
    return rows_by_table | {"publisher_pages": list(map(generator.page, range(40)))}


def _generate_parsed_tables(generator: MessyDataGenerator) -> dict[str, list[dict]]:
    def generate_snapshots(family, sources, snapshot_ids):
        return [
            row
            for source_name in sources
            for release_index, snapshot_id in enumerate(snapshot_ids)
            if source_name == sources[0] or generator.random() < 0.4
            for row in made_up.make_snapshot_rows(
                source_name,
                snapshot_id,
                generator.records(family, release_index),
                datetime(2026, 3, 8, 2, 30)
                + timedelta(days=generator.choice([0, 90, 150, 198])),
            )
        ]

    months = [f"2026-{month:02d}-04" for month in range(1, 9)]
    unlabelled_element = {
        "report_id": REPORT_IDS[0],
        "statement_name": "PDF",
        "value_text": "1",
    }
    return {
        "register_rows": generate_snapshots(
            REGISTER, ["register_a", "register_b"], REGISTER_SNAPSHOTS
        )
        + generate_snapshots(REGISTER, ["0596"], ["2026-02-30", "a/b=c d%"]),
        "tax_rows": generate_snapshots(TAX, ["tax_current_a", "0596"], months),
        "report_rows": generate_snapshots(REPORTS, ["reports_a", "0596"], months[:3]),
        "element_rows": generate_snapshots(
            ELEMENTS, ["elements_a_2024", "0596", "elements_x"], months[:3]
        )
        + made_up.make_snapshot_rows(
            "elements_a_2025", months[0], [unlabelled_element]
        ),
    }


def _generate_file_tables(generator: MessyDataGenerator) -> dict[str, list[dict]]:
    sources = {
        "register_a": REGISTER,
        "register_b": REGISTER,
        "tax_current_a": TAX,
        "tax_history_a": TAX,
        "reports_a": REPORTS,
        "elements_a_2025": ELEMENTS,
        "registers": REGISTER,
    }
    manifest, downloads = [], []
    for source_name, family in sources.items():
        contents = [
            generator.file(family, release_index) for release_index in range(11)
        ]
        for snapshot_id, content in zip(
            [*REGISTER_SNAPSHOTS[3:], "2026-09-24"], contents
        ):
            timestamps = [
                "2026-09-22T07:48:00Z",
                "2026-09-24T10:12:00Z",
                "2026-06-10T00:00:00Z",
            ]
            manifest.append(
                made_up.make_stored_file_row(
                    source_name,
                    snapshot_id,
                    content if generator.random() < 0.9 else contents[0],
                    last_modified_utc=generator.pick(timestamps, BAD_TIMES, 0.4),
                    cutoff_date=generator.pick(
                        ["2026-08-31"], ["2026-8-31", "2026-02-30"], 0.4
                    ),
                )
            )
        for _ in range(12):
            day_and_time = generator.choice(
                ["24 10:00:00", "25 10:00:00", "25 10:00:00.5", "25 23:59:59"]
            )
            row = made_up.make_download_row(
                len(downloads),
                source_name,
                f"2026-09-{day_and_time}",
                generator.choice(contents),
            )
            row["content_length"] = generator.choice(
                [row["content_length"]] * 5 + [None, 1]
            )
            row["file_name"] = generator.choice(
                [row["file_name"]] * 5 + ["other.ZIP", "other.csv"]
            )
            downloads.append(row)
    valid_file = made_up.make_source_file(TAX, generator.records(TAX, 0, CODES[:3]))
    manifest += [
        made_up.make_stored_file_row(
            "tax_history_a", "2026-09-25T100000Z", valid_file, size_bytes="+1"
        ),
        made_up.make_stored_file_row(
            "tax_b", "2026-01-01", valid_file, retrieved_at_utc=BAD_TIMES[0]
        ),
        made_up.make_stored_file_row("tax_c", "2026-01-01", valid_file),
        made_up.make_stored_file_row(
            "tax_c",
            "2026-01-01",
            valid_file,
            local_path="raw/tax_c/2026-01-01/later.csv",
        ),
        made_up.make_stored_file_row(
            "tax_d", "2026-01-01", valid_file, local_path="loose.csv"
        ),
        made_up.make_stored_file_row(
            "tax_d", "2026-01-01", valid_file, local_path="raw/tax_d//data.csv"
        ),
    ]
    stored_files = [{"local_path": "raw/stray", "content": b""}] + [
        row
        | {
            "content": generator.pick([row["content"]], [row["content"][::-1]], 0.1)
            or b""
        }
        for row in manifest
        if generator.random() < 0.93
    ]
    generator.shuffle(downloads)
    file_tables = {
        "manifest": manifest,
        "stored_files": stored_files,
        "downloads": downloads,
    }
    return file_tables | _generate_log_tables(generator, manifest)


def _generate_log_tables(
    generator: MessyDataGenerator, manifest: list[dict]
) -> dict[str, list[dict]]:
    conversions = [
        {
            "source_name": row["source_name"],
            "snapshot_id": row["local_path"].split("/")[2]
            + generator.choice([""] * 9 + ["-gone"]),
            "sha256": generator.choice([row["sha256"]] * 4 + ["other"]),
            "converter_version": generator.choice("1110"),
            "rows_total": generator.choice(["5", "5", "05", "6", "-5", ""]),
            "rows_kept": "4",
            "rows_dropped": "1",
            "parquet_path": "elsewhere",
            "converted_at_utc": generator.choice(
                ["2026-03-08T02:30:00Z", *BAD_TIMES[:2]]
            ),
        }
        for row in generator.sample(manifest[:-6], 25)
    ]
    timestamps = [
        f"2026-09-{day_and_time}Z"
        for day_and_time in ("20T23:59:59", "21T00:00:00", "22T07:48:00", "27T12:00:00")
    ]
    checks = [
        row
        | {
            "source_name": generator.choice(
                [row["source_name"]] * 9 + ["reports_unlisted"]
            ),
            "checked_at_utc": generator.choice(
                [*timestamps, *timestamps, "2026-03-08T02:30:00Z", BAD_TIMES[1]]
            ),
            "check_result": generator.choice(["new", "unchanged", "unchanged", "New"]),
        }
        for row in generator.choices(manifest, k=80)
    ]
    return {"conversion_log": conversions, "check_log": checks + checks[:20]}
