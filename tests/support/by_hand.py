"""Naive row-by-row reference implementation of ingestion, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import urljoin

from firmtrail.sources.families import FAMILIES, REGISTER, TAX, Family
from tests.support.made_up import sha256

UTC_FORMAT = "%Y-%m-%dT%H:%M:%SZ"


@dataclass
class ParsedFile:
    """A file's status and, if the status is 'ok', its parsed contents."""

    status: str
    family: Family | None = None
    header: list[str] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)

    def kept(self) -> list[tuple[int, dict]]:
        """Return (row number, record) pairs for the records that pass the privacy filter."""
        numbered_records = list(enumerate(self.records, 1))
        if self.family is REGISTER:
            privacy_rule = ("legal_form", ["Füüsilisest isikust ettevõtja"])
        elif self.family is TAX:
            privacy_rule = (
                "taxpayer_type",
                [None, "Self-employed person", "Non-resident"],
            )
        else:
            return numbered_records
        return [
            entry
            for entry in numbered_records
            if entry[1].get(privacy_rule[0]) not in privacy_rule[1]
        ]

    def counts(self) -> dict:
        n_total = len(self.records)
        n_kept = len(self.kept())
        counts = {
            "rows_total": n_total,
            "rows_kept": n_kept,
            "rows_dropped": n_total - n_kept,
        }
        return counts if self.status == "ok" else dict.fromkeys(counts)


def parse_datetime_strict(text: str | None, fmt: str = UTC_FORMAT) -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return parsed if parsed.strftime(fmt) == text else None


def get_source_family(source_name: str) -> Family | None:
    return next(
        (family for family in FAMILIES if source_name.startswith(f"{family.name}_")),
        None,
    )


def snapshot_id(entry: dict) -> str | None:
    return (entry["local_path"].split("/") + ["", ""])[2] or None


def parse_file(source_name: str, file_name: str, content: bytes) -> ParsedFile:
    family = get_source_family(source_name)
    if not family:
        return ParsedFile("bad_entry")
    if file_name.lower().endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            [member] = [
                member for member in archive.namelist() if not member.endswith("/")
            ]
            content = archive.read(member)
        except (zipfile.BadZipFile, zlib.error, ValueError):
            return ParsedFile("bad_archive")
    try:
        buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
        header, *lines = filter(
            None, csv.reader(buffer, delimiter=family.delimiter, strict=True)
        )
        records = [
            dict(zip(header, (x or None for x in line), strict=True)) for line in lines
        ]
    except (ValueError, csv.Error):
        return ParsedFile("bad_csv")
    if not all(header) or len(set(header)) != len(header):
        return ParsedFile("bad_csv")
    return ParsedFile("ok", family, header, records)


def audit(
    manifest: list[dict], stored_files: list[dict]
) -> list[tuple[dict, ParsedFile]]:
    content_by_path = {file["local_path"]: file["content"] for file in stored_files}
    last_path_by_snapshot = {
        (entry["source_name"], snapshot_id(entry)): entry["local_path"]
        for entry in sorted(manifest, key=lambda entry: entry["local_path"])
    }

    def audit_entry(entry):
        source_name = entry["source_name"]
        path = entry["local_path"]
        is_last = last_path_by_snapshot[source_name, snapshot_id(entry)] == path
        retrieved_at = parse_datetime_strict(entry["retrieved_at_utc"])
        if not (
            get_source_family(source_name)
            and snapshot_id(entry)
            and retrieved_at
            and is_last
        ):
            return ParsedFile("bad_entry")
        if path not in content_by_path:
            return ParsedFile("missing")
        if sha256(content_by_path[path]) != entry["sha256"]:
            return ParsedFile("damaged")
        return parse_file(source_name, path, content_by_path[path])

    return [(entry, audit_entry(entry)) for entry in manifest]


def build_lake_rows(
    audit_results: list[tuple[dict, ParsedFile]], family: Family, filtered=True
) -> list[dict]:
    rows = []
    for entry, file in audit_results:
        if file.family is family:
            cutoff = parse_datetime_strict(entry.get("cutoff_date"), "%Y-%m-%d")
            lineage = {
                "source_name": entry["source_name"],
                "snapshot_id": snapshot_id(entry),
                "file_sha256": entry["sha256"],
                "retrieved_at": parse_datetime_strict(entry["retrieved_at_utc"]),
                "cutoff_date": cutoff and cutoff.date(),
            }
            for row_number, record in (
                file.kept() if filtered else enumerate(file.records, 1)
            ):
                fields = {name: record.get(name) for name in family.fields}
                rows.append(fields | lineage | {"source_row": row_number})
    return rows


def register(downloads: list[dict], manifest: list[dict]) -> list[dict]:
    """Return each download with its outcome, as a row also usable in the manifest or check log."""
    manifest, attempts = list(manifest), []
    for download in sorted(
        downloads, key=lambda row: (row["retrieved_at"], row["download_id"])
    ):
        source_name, retrieved_at = download["source_name"], download["retrieved_at"]
        attempt = download | {
            "sha256": sha256(download["content"]),
            "size_bytes": len(download["content"]),
            "retrieved_at_utc": retrieved_at.strftime(UTC_FORMAT),
            "cutoff_date": download["cutoff_date"]
            and download["cutoff_date"].isoformat(),
        }
        source_entries = [
            entry for entry in manifest if entry["source_name"] == source_name
        ]
        duplicate_paths = [
            entry["local_path"]
            for entry in source_entries
            if entry["sha256"] == attempt["sha256"]
        ]
        if download["content_length"] not in (None, attempt["size_bytes"]):
            attempt |= {"outcome": "incomplete", "local_path": None}
        elif duplicate_paths:
            attempt |= {"outcome": "unchanged", "local_path": max(duplicate_paths)}
        else:
            timestamp = f"{retrieved_at:%Y-%m-%dT%H%M%SZ}"
            candidate_ids = [
                timestamp[:10],
                timestamp,
                f"{timestamp}-{download['download_id']}",
            ]
            unused_id = next(
                candidate
                for candidate in candidate_ids
                if candidate not in map(snapshot_id, source_entries)
            )
            path = f"raw/{source_name}/{unused_id}/{download['file_name']}"
            attempt |= {"outcome": "new", "local_path": path}
            manifest.append(attempt)
        attempts.append(attempt)
    return attempts


def discover_links(page: dict) -> list[dict]:
    links_by_kind = {}
    for href in re.findall('href="([^"]*)"', page["html"] or ""):
        _, slash, name = href.rpartition("/")
        name_match = re.fullmatch(
            r"(1\.reports|4\.\d{4}_elements)_until_(\d{8})(_\d+)?\.zip", name
        )
        if (
            page["page_kind"] == "tax"
            and slash
            and name in ("tax_current.csv", "tax_history.csv")
        ):
            links_by_kind.setdefault(name.removesuffix(".csv"), (None, href))
        if page["page_kind"] == "reports" and slash and name_match:
            if cutoff := parse_datetime_strict(name_match[2], "%d%m%Y"):
                kind = "reports" if name.startswith("1") else f"elements_{name[2:6]}"
                link = (cutoff.date(), urljoin(page["page_url"], href))
                links_by_kind[kind] = max(links_by_kind.get(kind, link), link)
    required_kinds = {
        "reports": ["reports", "elements"],
        "tax": ["tax_current", "tax_history"],
    }
    for kind in required_kinds.get(page["page_kind"], []):
        if not any(name.startswith(kind) for name in links_by_kind):
            links_by_kind[kind] = (None, None)
    return [
        {
            "page_id": page["page_id"],
            "link_kind": kind,
            "url": url,
            "cutoff_date": cutoff,
            "is_missing": url is None,
        }
        for kind, (cutoff, url) in links_by_kind.items()
    ]


def ingested_contents(downloads: list[dict], manifest: list[dict]) -> list[dict]:
    attempts = register(downloads, manifest)
    rows = []
    for first_attempt in (
        attempt for attempt in attempts if attempt["outcome"] == "new"
    ):
        file = parse_file(
            first_attempt["source_name"],
            first_attempt["file_name"],
            first_attempt["content"],
        )
        rows.append(
            {
                "source_name": first_attempt["source_name"],
                "sha256": first_attempt["sha256"],
                "first_retrieved_at": first_attempt["retrieved_at"],
                "size_bytes": first_attempt["size_bytes"],
                "n_downloads": sum(
                    x["local_path"] == first_attempt["local_path"] for x in attempts
                ),
                "is_readable": file.status == "ok",
                **file.counts(),
            }
        )
    return rows
