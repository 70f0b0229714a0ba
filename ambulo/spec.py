"""Specification of the emergency-medical-encounter feed.

Column names of the encounter feed appear here and nowhere else in the
operators; the operators take these lists as arguments so they stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 22 fields of a delivered line, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "incident_dt",
    "incident_county",
    "chief_complaint_dispatch",
    "chief_complaint_anatomic_loc",
    "primary_symptom",
    "provider_impression_primary",
    "disposition_ed",
    "disposition_hospital",
    "injury_flg",
    "naloxone_given_flg",
    "medication_given_other_flg",
    "destination_type",
    "provider_type_structure",
    "provider_type_service",
    "provider_type_service_level",
    "provider_to_scene_mins",
    "provider_to_destination_mins",
    "unit_notified_by_dispatch_dt",
    "unit_arrived_on_scene_dt",
    "unit_arrived_to_patient_dt",
    "unit_left_scene_dt",
    "patient_arrived_destination_dt",
)

# Delivery width contract, in characters, per raw column. A file holding a
# longer value is refused as a whole.
RAW_WIDTHS: dict[str, int] = {
    "incident_dt": 50,
    "incident_county": 100,
    "chief_complaint_dispatch": 400,
    "chief_complaint_anatomic_loc": 400,
    "primary_symptom": 400,
    "provider_impression_primary": 400,
    "disposition_ed": 200,
    "disposition_hospital": 200,
    "injury_flg": 50,
    "naloxone_given_flg": 50,
    "medication_given_other_flg": 50,
    "destination_type": 200,
    "provider_type_structure": 200,
    "provider_type_service": 200,
    "provider_type_service_level": 510,
    "provider_to_scene_mins": 510,
    "provider_to_destination_mins": 510,
    "unit_notified_by_dispatch_dt": 510,
    "unit_arrived_on_scene_dt": 510,
    "unit_arrived_to_patient_dt": 510,
    "unit_left_scene_dt": 500,
    "patient_arrived_destination_dt": 500,
}

# Lineage columns stamped on every landed line.
LINEAGE: tuple[str, ...] = ("run_id", "file_name", "load_utc", "source_row_num")

# Descriptive text columns: trimmed, blank becomes NULL, case kept.
TEXT_COLUMNS: tuple[str, ...] = (
    "incident_county",
    "chief_complaint_dispatch",
    "chief_complaint_anatomic_loc",
    "primary_symptom",
    "provider_impression_primary",
    "disposition_ed",
    "disposition_hospital",
    "destination_type",
    "provider_type_structure",
    "provider_type_service",
    "provider_type_service_level",
)

# Event times: raw column -> typed silver column.
TIMESTAMP_COLUMNS: dict[str, str] = {
    "incident_dt": "incident_dttm",
    "unit_notified_by_dispatch_dt": "unit_notified_by_dispatch_dttm",
    "unit_arrived_on_scene_dt": "unit_arrived_on_scene_dttm",
    "unit_arrived_to_patient_dt": "unit_arrived_to_patient_dttm",
    "unit_left_scene_dt": "unit_left_scene_dttm",
    "patient_arrived_destination_dt": "patient_arrived_destination_dttm",
}

# The six event times in their expected chronological order.
MILESTONES: tuple[str, ...] = tuple(TIMESTAMP_COLUMNS.values())

MINUTE_COLUMNS: tuple[str, ...] = ("provider_to_scene_mins", "provider_to_destination_mins")

FLAG_COLUMNS: tuple[str, ...] = ("injury_flg", "naloxone_given_flg", "medication_given_other_flg")

# Order of the 22 raw values inside the record fingerprint (not file order).
HASH_ORDER: tuple[str, ...] = (
    "incident_dt",
    "incident_county",
    "chief_complaint_dispatch",
    "chief_complaint_anatomic_loc",
    "primary_symptom",
    "provider_impression_primary",
    "disposition_ed",
    "disposition_hospital",
    "destination_type",
    "provider_type_structure",
    "provider_type_service",
    "provider_type_service_level",
    "provider_to_scene_mins",
    "provider_to_destination_mins",
    "unit_notified_by_dispatch_dt",
    "unit_arrived_on_scene_dt",
    "unit_arrived_to_patient_dt",
    "unit_left_scene_dt",
    "patient_arrived_destination_dt",
    "injury_flg",
    "naloxone_given_flg",
    "medication_given_other_flg",
)

# Validation rules, first failure wins: (error type, typed column, failing test).
# "null" fails on a NULL value, "invalid_flag" on a flag normalised to X.
REJECT_RULES: tuple[tuple[str, str, str], ...] = (
    ("INVALID_INCIDENT_DT", "incident_dttm", "null"),
    ("MISSING_COUNTY", "incident_county", "null"),
    ("INVALID_INJURY_FLG", "injury_flg", "invalid_flag"),
    ("INVALID_NALOXONE_FLG", "naloxone_given_flg", "invalid_flag"),
    ("INVALID_MED_GIVEN_FLG", "medication_given_other_flg", "invalid_flag"),
)

REJECT_MESSAGE_PREFIX = "Row rejected in silver validation. BronzeId="

# Columns of the silver clean table, in order.
SILVER_COLUMNS: tuple[str, ...] = (
    "silver_id",
    "run_id",
    "file_name",
    "load_utc",
    "source_row_num",
    "incident_dttm",
    "incident_county",
    "chief_complaint_dispatch",
    "chief_complaint_anatomic_loc",
    "primary_symptom",
    "provider_impression_primary",
    "disposition_ed",
    "disposition_hospital",
    "injury_flg",
    "naloxone_given_flg",
    "medication_given_other_flg",
    "destination_type",
    "provider_type_structure",
    "provider_type_service",
    "provider_type_service_level",
    "provider_to_scene_mins",
    "provider_to_destination_mins",
    "unit_notified_by_dispatch_dttm",
    "unit_arrived_on_scene_dttm",
    "unit_arrived_to_patient_dttm",
    "unit_left_scene_dttm",
    "patient_arrived_destination_dttm",
    "incident_date",
    "record_hash",
)

REJECT_COLUMNS: tuple[str, ...] = (
    "reject_id",
    "run_id",
    "file_name",
    "load_utc",
    "source_row_num",
    "error_type",
    "error_message",
    "incident_dt",
    "incident_county",
    "primary_symptom",
    "provider_type_service_level",
)

SILVER_PIPELINE = "SILVER_EMS"
SILVER_STEP = "SILVER_LOAD"
GOLD_STEP = "GOLD_LOAD"


@dataclass(frozen=True)
class Dimension:
    """A non-date dimension of the star.

    ``attributes`` are the dimension's own columns; ``sources`` the silver
    columns whose values feed them (several sources for a shared dimension).
    ``roles`` maps each fact key column to the silver columns it looks up.
    """

    name: str
    key: str
    attributes: tuple[str, ...]
    roles: dict[str, tuple[str, ...]]
    kind: str = "simple"  # simple | composite | current | shared
    extra_defaults: dict[str, object] = field(default_factory=dict)


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("county", "county_key", ("county_name",), {"county_key": ("incident_county",)}),
    Dimension(
        "complaint",
        "complaint_key",
        ("chief_complaint_dispatch", "chief_complaint_anatomic_loc"),
        {"complaint_key": ("chief_complaint_dispatch", "chief_complaint_anatomic_loc")},
        kind="composite",
    ),
    Dimension(
        "symptom",
        "symptom_key",
        ("primary_symptom", "provider_impression_primary"),
        {"symptom_key": ("primary_symptom", "provider_impression_primary")},
        kind="composite",
    ),
    Dimension(
        "provider",
        "provider_key",
        ("provider_type_structure", "provider_type_service", "provider_type_service_level"),
        {"provider_key": ("provider_type_structure", "provider_type_service", "provider_type_service_level")},
        kind="current",
    ),
    Dimension(
        "disposition",
        "disposition_key",
        ("disposition_name",),
        {"disposition_ed_key": ("disposition_ed",), "disposition_hospital_key": ("disposition_hospital",)},
        kind="shared",
    ),
    Dimension(
        "destination_type",
        "destination_type_key",
        ("destination_type_name",),
        {"destination_type_key": ("destination_type",)},
    ),
)

DIMENSION_BY_NAME: dict[str, Dimension] = {d.name: d for d in DIMENSIONS}

# Role-playing date keys of the fact: key column -> silver time column.
DATE_ROLES: dict[str, str] = {
    "incident_date_key": "incident_dttm",
    "unit_notified_date_key": "unit_notified_by_dispatch_dttm",
    "arrived_scene_date_key": "unit_arrived_on_scene_dttm",
    "arrived_patient_date_key": "unit_arrived_to_patient_dttm",
    "left_scene_date_key": "unit_left_scene_dttm",
    "arrived_destination_date_key": "patient_arrived_destination_dttm",
}

FACT_COLUMNS: tuple[str, ...] = (
    "encounter_key",
    *DATE_ROLES.keys(),
    "county_key",
    "complaint_key",
    "symptom_key",
    "provider_key",
    "disposition_ed_key",
    "disposition_hospital_key",
    "destination_type_key",
    "provider_to_scene_mins",
    "provider_to_destination_mins",
    "injury_flg",
    "naloxone_given_flg",
    "medication_given_other_flg",
    "run_id",
    "file_name",
    "source_row_number",
    "record_hash",
)
