"""The study's fixed vocabulary: measures, their order, cohorts and missing-value tokens.

Everything a job hard-codes about the clinical study lives here, so the
operators themselves stay generic (they take column names and predicates).
"""

from __future__ import annotations

# The five measured cell populations, in the study's category order
# (b_cell 1, cd8_t_cell 2, cd4_t_cell 3, nk_cell 4, monocyte 5).
POPULATIONS: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Subject attributes carried by a landed row (one value per subject in the store).
SUBJECT_ATTRIBUTES: tuple[str, ...] = ("project", "condition", "age", "sex", "treatment", "response")

# Response codes and their display labels.
RESPONDER_CODE = "yes"
NON_RESPONDER_CODE = "no"
UNKNOWN_RESPONSE = "unknown"
RESPONSE_LABELS: dict[str, str] = {"yes": "Responder", "no": "Non-responder"}
RESPONDER = "Responder"
NON_RESPONDER = "Non-responder"

# Missing-value tokens of the landed CSV files, matched exactly and case-sensitively
# (the empty field is already null). Lower-case "none" is a real value.
NA_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Landed text fields and numeric fields, in the order of the CSV layout.
FEED_TEXT_FIELDS: tuple[str, ...] = (
    "project", "subject", "condition", "sex", "treatment", "response", "sample", "sample_type",
)
FEED_NUMERIC_FIELDS: tuple[str, ...] = (
    "age", "time_from_treatment_start", "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte",
)
# The fifteen CSV data fields in file layout order (lab_note is ignored by loaders).
FEED_FIELDS: tuple[str, ...] = (
    "project", "subject", "condition", "age", "sex", "treatment", "response", "sample",
    "sample_type", "time_from_treatment_start", "b_cell", "cd8_t_cell", "cd4_t_cell",
    "nk_cell", "monocyte",
)
# Fields that must be present for a landed row to be loadable (response may be missing).
REQUIRED_FEED_FIELDS: tuple[str, ...] = tuple(f for f in FEED_FIELDS if f != "response")

# The study's four named cohorts, as exact equality tests on joined sample rows.
COMPARISON_COHORT: dict[str, object] = {
    "condition": "melanoma", "treatment": "miraclib", "sample_type": "PBMC",
}
COMPARISON_RESPONSES: tuple[str, ...] = (RESPONDER_CODE, NON_RESPONDER_CODE)
BASELINE_COHORT: dict[str, object] = {
    "condition": "melanoma", "treatment": "miraclib", "sample_type": "PBMC",
    "time_from_treatment_start": 0,
}
MALE_RESPONDER_COHORT: dict[str, object] = {
    "condition": "melanoma", "sex": "M", "response": "yes", "time_from_treatment_start": 0,
}
MALE_DIAGNOSTIC_COHORT: dict[str, object] = {
    "condition": "melanoma", "sex": "M", "time_from_treatment_start": 0,
}
BASELINE_TIME = 0

# Drug arms of the drug comparison.
DRUG_COMPARISON_COHORT: dict[str, object] = {"condition": "melanoma", "sample_type": "PBMC"}
DRUG_A = "miraclib"
DRUG_B = "tolvanib"

# The reference donor measured in every run for lab quality control (exact subject id).
REFERENCE_DONOR = "QCD-000001"

# Subjects who withdrew their consent.
WITHDRAWN_SUBJECTS: tuple[str, ...] = ("sbj0000000001", "sbj0000000002", "QCD-000001")
