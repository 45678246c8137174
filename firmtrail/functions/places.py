"""Derive counties, municipalities and region groups from the publishers' place names."""

from __future__ import annotations

from firmtrail.functions.text import extract_group, case_when, trimmed

UNKNOWN_PLACE = "Unknown"

# Region groups used in growth reporting.
TALLINN = "Tallinn"
HARJU_EXCL_TALLINN = "Harju (excl. Tallinn)"
TARTU_CITY = "Tartu city"
REST_OF_ESTONIA = "Rest of Estonia"
KNOWN_REGIONS = (TALLINN, HARJU_EXCL_TALLINN, TARTU_CITY, REST_OF_ESTONIA)


def tax_county(county_text: str) -> str:
    """Extract the county from 'County ( Municipality )', or null if there is no parenthesis."""
    return trimmed(f"left({county_text}, instr({county_text}, '(') - 1)")


def tax_municipality(county_text: str) -> str:
    """Extract the municipality from 'County ( Municipality )'."""
    return trimmed(extract_group(county_text, r"\(([^)]*)\) *\z"))


def register_county(area_name: str) -> str:
    """Extract the county X from 'locality, municipality, X maakond'."""
    last_part = f"substring_index({area_name}, ',', -1)"
    return trimmed(extract_group(last_part, r"(?s)\A(.*) maakond\s*\z"))


def region_group(county: str, municipality: str) -> str:
    """Map a location to its region group, separating Tallinn and Tartu from their counties."""
    return case_when(
        {
            UNKNOWN_PLACE: f"{county} IS NULL",
            TALLINN: f"{county} = 'Harju' AND {municipality} = 'Tallinn'",
            HARJU_EXCL_TALLINN: f"{county} = 'Harju'",
            TARTU_CITY: f"{county} = 'Tartu' AND {municipality} = 'Tartu linn'",
        },
        otherwise=REST_OF_ESTONIA,
    )
