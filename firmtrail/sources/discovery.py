"""Find the current download links on the publishers' pages.

Report file names include a cutoff date and the share links for tax files change, so the URLs must
be rediscovered before each download.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from firmtrail.functions.parsing import COMPACT_DATE
from firmtrail.functions.text import extract_group, comma_separated, literal, is_in
from firmtrail.functions.urls import resolve_url, remove_dot_segments
from firmtrail.operators.frames import aggregate

# URL suffix patterns, and the link kinds required for each page kind.
REPORT_LINK = (
    r"/(?:1\.reports|4\.([0-9]{4})_elements)_until_([0-9]{8})(?:_[0-9]+)?\.zip\z"
)
TAX_LINK = r"/(tax_current|tax_history)\.csv\z"
REQUIRED_LINKS = {
    "reports": ("reports", "elements"),
    "tax": ("tax_current", "tax_history"),
}


def discover_links(pages: DataFrame, years: Collection[int] | None = None) -> DataFrame:
    """Return one row per page and `link_kind`, flagging absent required kinds with `is_missing`.

    For report pages, select the latest 'reports' link and the latest 'elements_<year>' link per
    year, resolved against the page URL. For tax pages, select the first link of each kind, as is.
    If `years` is given, ignore element links for other fiscal years.
    """
    when_clauses = " ".join(
        f"WHEN {literal(page_kind)} THEN array({comma_separated(map(literal, link_kinds))})"
        for page_kind, link_kinds in REQUIRED_LINKS.items()
    )
    required_links = pages.selectExpr(
        "page_id", f"explode(CASE page_kind {when_clauses} END) AS kind"
    )
    candidates = _extract_candidate_links(pages)
    if years is not None:
        candidates = candidates.filter(
            f"year IS NULL OR {is_in('year', map(str, years))}"
        )
    selected_links = aggregate(
        candidates,
        ["page_id", "kind", "year"],
        "max(struct(cutoff_date, if(cutoff_date IS NULL, -position, 0), url)) AS link",
    )
    return required_links.join(selected_links, ["page_id", "kind"], "left").selectExpr(
        "page_id",
        "concat_ws('_', kind, year) AS link_kind",
        "link.url",
        "link.cutoff_date",
        "link IS NULL AS is_missing",
    )


def get_failed_pages(links: DataFrame) -> DataFrame:
    """Return the pages from `discover_links` that lack a required link, with the missing kinds."""
    return aggregate(
        links.filter("is_missing"),
        ["page_id"],
        "array_join(sort_array(collect_set(link_kind)), ', ') AS missing_kinds",
    )


def _extract_candidate_links(pages: DataFrame) -> DataFrame:
    hrefs = "regexp_extract_all(html, " + literal('href="([^"]*)"') + ")"
    year = f"nullif({extract_group('href', REPORT_LINK, 1)}, '')"
    links = pages.selectExpr(
        "page_id", "page_kind", "page_url", f"posexplode({hrefs}) AS (position, href)"
    ).filter(
        f"page_kind = 'reports' AND href RLIKE {literal(REPORT_LINK)}"
        f" OR page_kind = 'tax' AND href RLIKE {literal(TAX_LINK)}"
    )
    parsed_links = links.selectExpr(
        "*",
        f"{year} AS year",
        f"{COMPACT_DATE.parse(extract_group('href', REPORT_LINK, 2))} AS cutoff_date",
        f"{resolve_url('ltrim(href)', 'page_url')} AS absolute",
    ).filter("page_kind = 'tax' OR cutoff_date IS NOT NULL")
    report_kind = "if(year IS NULL, 'reports', 'elements')"
    return parsed_links.selectExpr(
        "page_id",
        "position",
        "year",
        "cutoff_date",
        f"if(page_kind = 'tax', {extract_group('href', TAX_LINK)}, {report_kind}) AS kind",
        f"if(page_kind = 'tax', href, {remove_dot_segments('absolute')}) AS url",
    )
