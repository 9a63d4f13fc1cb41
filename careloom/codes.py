"""Concept ids and other constants from the source EMR that are shared across jobs.

Codes used by a single job are defined alongside that job. Labels are in ``codebooks``.
"""

from datetime import date

# Answer concepts.
YES = 1065
NO = 1066
UNKNOWN = 1067
NOT_APPLICABLE = 1175
OTHER = 5622
POSITIVE = 703
NEGATIVE = 664

# Lab tests.
VIRAL_LOAD = 856
CD4_PERCENT = 730
CD4_COUNT = 5497

# Viral loads at or above this value (copies/mL) are unsuppressed.
HIGH_VIRAL_LOAD_THRESHOLD = 1000

# Question concepts.
PROBLEM_ADDED = 6042
ALCOHOL_USE = 5319
MARITAL_STATUS = 1054
CONTACT_CLINIC_NUMBER = 9775
DEPRESSION_ITEMS = (7806, 7807, 7808, 7809, 7810, 7811, 7812, 7813, 7814)

# Encounter types.
ADULT_INITIAL = 1
ADULT_RETURN = 2
OUTREACH = 21
YOUTH_INITIAL = 105
YOUTH_RETURN = 106
COUNSELLING = 110
DRUG_REFILL = 186
COVID_ASSESSMENT = 208
OVC_EXIT = 220
CONTACT_LISTING = 243
ADULT_ENCOUNTER_TYPES = (ADULT_INITIAL, ADULT_RETURN)
ALLERGY_ENCOUNTER_TYPES = (ADULT_INITIAL, YOUTH_RETURN)
ADHERENCE_ENCOUNTER_TYPES = (ADULT_RETURN, YOUTH_RETURN, COUNSELLING, 129)
DEPRESSION_ENCOUNTER_TYPES = (
    YOUTH_INITIAL,
    YOUTH_RETURN,
    COUNSELLING,
    129,
    140,
    163,
    191,
)

# Visit types for transit patients, who attend a clinic only temporarily.
TRANSIT_VISIT_TYPES = (23, 24, 43, 80, 118, 119, 120, 123, 124, 129)

# Care statuses recorded by outreach.
DIED = 159
TRANSFERRED = 9887

# Programmes.
OVC_PROGRAMME = 2
MOTHERS_PROGRAMME = 4
INFANTS_PROGRAMME = 29

# Identifier types.
LEGACY_RECORD_NUMBER = 3
NETWORK_NUMBER = 8
CLINIC_NUMBER = 28
INFANT_NUMBER = 38

# Person attribute types.
TEST_PATIENT = 28
OCCUPATION = 42
EDUCATION = 73

# The source data's sentinel for an unknown date, and the start date of the HIV programme.
UNKNOWN_DATE_SENTINEL = date(1900, 1, 1)
PROGRAMME_START_DATE = date(1997, 1, 1)
