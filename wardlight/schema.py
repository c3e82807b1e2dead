"""Column names and constants for the emergency-visit data model."""

SEED = 42

# Urgency levels, from most to least severe.
LEVELS = (1, 2, 3, 4, 5)

# Visit record columns, in export order, mapped to their CSV headers in delivered files.
CSV_HEADERS = {
    "ed_group": "Group",
    "sex": "Sex",
    "age": "Age",
    "patients_per_hour": "Patients number per hour",
    "arrival_mode": "Arrival mode",
    "injury": "Injury",
    "chief_complain": "Chief_complain",
    "mental": "Mental",
    "pain": "Pain",
    "nrs_pain": "NRS_pain",
    "sbp": "SBP",
    "dbp": "DBP",
    "hr": "HR",
    "rr": "RR",
    "bt": "BT",
    "saturation": "Saturation",
    "ktas_rn": "KTAS_RN",
    "diagnosis": "Diagnosis in ED",
    "disposition": "Disposition",
    "ktas_expert": "KTAS_expert",
    "error_group": "Error_group",
    "stay_min": "Length of stay_min",
    "ktas_duration_min": "KTAS duration_min",
    "mistriage": "mistriage",
}
RAW_COLUMNS = tuple(CSV_HEADERS)

LABEL_COLUMN = "ktas_expert"
REQUIRED_COLUMNS = (LABEL_COLUMN, "chief_complain", "diagnosis")
CODED_COLUMNS = (
    "ed_group",
    "sex",
    "arrival_mode",
    "injury",
    "mental",
    "pain",
    "disposition",
)
MEASUREMENTS = (
    "age",
    "patients_per_hour",
    "nrs_pain",
    "sbp",
    "dbp",
    "hr",
    "rr",
    "bt",
    "saturation",
    "stay_min",
    "ktas_duration_min",
)

# A visit's current record is the most recently updated one; ties go to the most recently loaded.
RECORD_PRECEDENCE = ("updated_at", "record_id")

# Vital signs whose missing values are imputed before the training flags are derived.
KEY_VITALS = ("sbp", "saturation", "hr", "rr")

# Features that are only known after the visit, so they are unavailable at triage time.
OUTCOME_COLUMNS = ("disposition", "stay_min", "ktas_duration_min")

# Identifiers, raw text, and the levels and audit codes that would leak the label.
NON_FEATURE_COLUMNS = (
    "record_id",
    "visit_id",
    "site_id",
    "file_id",
    "chief_complain",
    "diagnosis",
    "level",
    "ktas_expert",
    "ktas_rn",
    "error_group",
    "mistriage",
)

# Cleaned text columns mapped to their source columns.
CLEAN_TEXTS = {"complaint_clean": "chief_complain", "diagnosis_clean": "diagnosis"}

FLAGS = (
    "critical_vitals",
    "mental_severity",
    "peds_resp_distress",
    "cardiac_risk",
    "severe_pain",
    "moderate_pain",
)

# Triage form fields: categorical, free-text, and numeric with their valid ranges.
FORM_CATEGORICAL_COLUMNS = (
    "ed_group",
    "sex",
    "arrival_mode",
    "injury",
    "mental",
    "pain",
)
FORM_TEXT_COLUMNS = ("chief_complain", "diagnosis")
FORM_RANGES = {
    "age": (0, 120),
    "patients_per_hour": (0, 50),
    "nrs_pain": (0, 10),
    "sbp": (0, 300),
    "dbp": (0, 200),
    "hr": (0, 300),
    "rr": (0, 60),
    "bt": (25, 45),
    "saturation": (0, 100),
}
FORM_NUMERIC_COLUMNS = tuple(FORM_RANGES)
FORM_COLUMNS = (*FORM_CATEGORICAL_COLUMNS, *FORM_TEXT_COLUMNS, *FORM_NUMERIC_COLUMNS)
