"""Table profiles: which tables a dataset has and how each one is checked.

Checks know nothing about claims; a profile is data. Every table gets the
volume check (``qa_rowcount``); a table with a duplicate key also gets the
duplicate check (``qa_duplicate``) and a table with date columns the
freshness check (``qa_date_range``). Callers may declare their own profiles
with the same two classes and pass them to the run.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

FRESHNESS = "qa_date_range"
DUPLICATES = "qa_duplicate"
VOLUME = "qa_rowcount"
CHECKS = (FRESHNESS, DUPLICATES, VOLUME)

PATIENT_ID = ("patient_id",)
TOKENS = ("patient_token_1", "patient_token_2")


@dataclass(frozen=True)
class TableSpec:
    """How one table of a profile is checked.

    ``patient_cols``: one column (a patient id; NULL ids are not patients) or
    several (a token tuple; NULL is a value of its own). ``duplicate_key``:
    columns whose repeated values are counted, first one being the event id.
    ``date_cols``: event dates in order of preference. ``date_label``: stem of
    the freshness labels. ``bucket``: freshness bucket of the labels when the
    label words do not say it. ``alert_table``: the table a duplicate alert
    names when the column prefix does not say it. ``optional``: an absent
    snapshot is skipped instead of reported. ``id_col``: the event id of a table
    without a duplicate key.
    """

    name: str
    patient_cols: tuple[str, ...] = ()
    duplicate_key: tuple[str, ...] = ()
    duplicate_prefix: str | None = None
    date_cols: tuple[str, ...] = ()
    date_label: str | None = None
    bucket: str | None = None
    alert_table: str | None = None
    optional: bool = False
    id_col: str | None = None

    @property
    def event_id(self) -> str | None:
        """The column that tells the table's events apart."""
        return self.duplicate_key[0] if self.duplicate_key else self.id_col

    def checks(self) -> tuple[str, ...]:
        out = []
        if self.date_cols:
            out.append(FRESHNESS)
        if self.duplicate_key:
            out.append(DUPLICATES)
        out.append(VOLUME)
        return tuple(out)

    def required_columns(self, check: str) -> tuple[str, ...]:
        if check == FRESHNESS:
            return self.date_cols
        if check == DUPLICATES:
            return self.duplicate_key
        return self.patient_cols


@dataclass(frozen=True)
class Profile:
    """A family of table layouts. ``label_style`` 'parenthesized' writes
    freshness labels as '<stem> (LATEST)' instead of '<stem> LATEST'.
    ``coverage_table`` holds the days on which patients were covered."""

    name: str
    tables: tuple[TableSpec, ...]
    label_style: str = "plain"
    aliases: tuple[str, ...] = field(default_factory=tuple)
    coverage_table: str | None = None

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(f"{name} is not a table of profile {self.name}")

    def review_label(self, stem: str) -> str:
        return f"{stem} (LATEST)" if self.label_style == "parenthesized" else f"{stem} LATEST"

    def baseline_label(self, stem: str) -> str:
        return f"{stem} (PREVIOUS)" if self.label_style == "parenthesized" else f"{stem} PREVIOUS"


def _patients(name: str, cols: tuple[str, ...]) -> TableSpec:
    return TableSpec(name, patient_cols=cols)


PLAID = Profile(
    "plaid",
    (
        TableSpec(
            "MEDICAL_EVENTS",
            patient_cols=PATIENT_ID,
            duplicate_key=("medical_event_id", "patient_id"),
            duplicate_prefix="medical",
            date_cols=("service_date",),
            date_label="MAX SERVICE_DATE",
        ),
        TableSpec(
            "PHARMACY_EVENTS",
            patient_cols=PATIENT_ID,
            duplicate_key=("pharmacy_event_id", "patient_id"),
            duplicate_prefix="pharmacy",
            date_cols=("fill_date",),
            date_label="MAX FILL_DATE",
        ),
        _patients("PATIENT_DEMOGRAPHICS", PATIENT_ID),
        _patients("PATIENT_ENROLLMENT", PATIENT_ID),
        _patients("PATIENT_GEOGRAPHY", PATIENT_ID),
        TableSpec("PLANS"),
        TableSpec("PROVIDERS"),
    ),
    coverage_table="PATIENT_ENROLLMENT",
)

KRD = Profile(
    "krd",
    (
        TableSpec(
            "INPATIENT_EVENTS",
            patient_cols=PATIENT_ID,
            duplicate_key=("utilization_id", "patient_id"),
            duplicate_prefix="inpatient",
            date_cols=("claim_through_date", "discharge_date", "claim_from_date", "admit_date"),
            date_label="MAX INPATIENT DATE",
        ),
        TableSpec(
            "NON_INPATIENT_EVENTS",
            patient_cols=PATIENT_ID,
            duplicate_key=("utilization_id", "patient_id"),
            duplicate_prefix="non_inpatient",
            date_cols=("service_date",),
            date_label="MAX NON_INPATIENT SERVICE_DATE",
        ),
        TableSpec(
            "PHARMACY_EVENTS",
            patient_cols=PATIENT_ID,
            duplicate_key=("pharmacy_event_id", "patient_id"),
            duplicate_prefix="rx",
            date_cols=("fill_date",),
            date_label="MAX RX FILL_DATE",
        ),
        _patients("PATIENT_DEMOGRAPHICS", PATIENT_ID),
        _patients("PATIENT_GEOGRAPHY", PATIENT_ID),
        _patients("PATIENT_INSURANCE", PATIENT_ID),
        _patients("PATIENT_MORTALITY", PATIENT_ID),
        TableSpec("PROVIDERS"),
    ),
    coverage_table="PATIENT_INSURANCE",
)

HT = Profile(
    "ht",
    (
        TableSpec(
            "MEDICAL_HEADERS",
            patient_cols=TOKENS,
            duplicate_key=("encounter_key",) + TOKENS,
            duplicate_prefix="headers",
        ),
        TableSpec(
            "MEDICAL_SERVICE_LINES",
            patient_cols=TOKENS,
            date_cols=("service_to", "service_from", "date_of_service"),
            date_label="MAX SERVICE_LINE DATE",
            id_col="encounter_key",
        ),
        TableSpec(
            "PHARMACY",
            patient_cols=TOKENS,
            duplicate_key=("claim_id",) + TOKENS,
            duplicate_prefix="pharmacy",
            date_cols=("fill_date",),
            date_label="MAX RX FILL_DATE",
        ),
        _patients("PATIENT_ENROLLMENT", TOKENS),
        _patients("PATIENT_SUMMARIES", TOKENS),
        TableSpec("PLANS"),
        TableSpec("PAYERS"),
        TableSpec("PROVIDER_SUMMARIES"),
        TableSpec("ALLOWED_AMOUNTS", optional=True),
        TableSpec("VISIT_SUMMARIES", optional=True),
    ),
    label_style="parenthesized",
    aliases=("houndstooth", "encounters", "encounters+"),
    coverage_table="PATIENT_ENROLLMENT",
)

SHIPPED: dict[str, Profile] = {p.name: p for p in (PLAID, KRD, HT)}

# Prefixes of the wide duplicate report, in column order.
SHIPPED_PREFIXES = ("pharmacy", "medical", "rx", "inpatient", "non_inpatient", "headers")


def read_profiles(text: str) -> dict[str, Profile]:
    """Profiles declared as JSON: a list of objects with the fields of
    :class:`Profile`, whose ``tables`` have those of :class:`TableSpec`. They join the
    shipped profiles; one with the name of a shipped profile takes its place."""

    def frozen(fields: dict) -> dict:
        return {name: tuple(value) if isinstance(value, list) else value for name, value in fields.items()}

    declared = [Profile(**frozen(p | {"tables": [TableSpec(**frozen(t)) for t in p["tables"]]})) for p in json.loads(text)]
    return SHIPPED | {p.name: p for p in declared}


def profile_aliases(profiles: dict[str, Profile]) -> dict[str, str]:
    """Lower-case label -> canonical profile name, names included."""
    out: dict[str, str] = {}
    for p in profiles.values():
        out[p.name.lower()] = p.name
        for a in p.aliases:
            out[a.lower()] = p.name
    return out


def duplicate_prefixes(profiles: dict[str, Profile]) -> tuple[str, ...]:
    """Wide-report prefixes: the shipped ones first, then any new ones."""
    seen = list(SHIPPED_PREFIXES)
    for p in profiles.values():
        for t in p.tables:
            if t.duplicate_prefix and t.duplicate_prefix not in seen:
                seen.append(t.duplicate_prefix)
    return tuple(seen)
