"""Resolve relative links against a page's URL (RFC 3986, section 5.2)."""

from __future__ import annotations

from firmtrail.functions.text import extract_group

SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
URL_PARTS = rf"(?s)\A(({SCHEME})?(?://[^/?#]*)?)([^?#]*)(.*)"


def _split_url(url: str) -> tuple[str, ...]:
    """Split a URL into its origin, scheme, path and suffix (query and fragment)."""
    return tuple(extract_group(url, URL_PARTS, group) for group in (1, 2, 3, 4))


def resolve_url(link: str, base_url: str) -> str:
    """Resolve a link against `base_url` to produce an absolute URL."""
    origin, scheme, path, _ = _split_url(base_url)
    base_dir = extract_group(f"concat('/', ltrim('/', {path}))", r"(?s)\A(.*/)")
    return f"""concat(CASE
        WHEN {link} RLIKE '^{SCHEME}' THEN ''
        WHEN startswith({link}, '//') THEN {scheme}
        WHEN startswith({link}, '/') THEN {origin}
        WHEN startswith({link}, '?') THEN concat({origin}, {path})
        WHEN startswith({link}, '#') THEN substring_index({base_url}, '#', 1)
        ELSE concat({origin}, {base_dir}) END, {link})"""


def remove_dot_segments(url: str) -> str:
    """Resolve '.' and '..' segments in the URL path to a file; '..' stops at the root."""
    origin, _, path, suffix = _split_url(url)
    segments = f"""aggregate(split({path}, '/'), cast(array() AS array<string>), (kept, step) ->
        CASE step
            WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
            ELSE array_append(kept, step) END)"""
    return f"concat({origin}, array_join({segments}, '/'), {suffix})"
