"""Mappings from coded answers to labels, spelled exactly as the warehouse expects.

For questions that allow multiple answers, codebook entries are listed in priority order.
"""

YES_NO_ANSWERS = {1065: "Yes", 1066: "No"}

LAB_TESTS = {856: "VL", 730: "CD4 %", 5497: "CD4 Count"}

REGIMEN_LINES = {1: "FirstLine", 2: "SecondLine", 3: "ThirdLine"}

VISIT_TYPES = {
    1246: "SCHEDULED VISIT",
    1838: "UNSCHEDULED VISIT LATE",
    1837: "UNSCHEDULED VISIT EARLY",
    8914: "UNSCHEDULED OUTPATIENT VISIT",
    2345: "FOLLOW-UP",
    7850: "INITIAL VISIT",
}

FAMILY_PLANNING_METHODS = {
    5279: "INJECTABLE CONTRACEPTIVES",
    5278: "DIAPHRAGM",
    5275: "INTRAUTERINE DEVICE",
    5276: "FEMALE STERILIZATION",
    190: "CONDOMS",
    780: "ORAL CONTRACEPTION",
    5277: "NATURAL FAMILY PLANNING",
    907: "MEDROXYPROGESTERONE ACETATE",
    6220: "CONTRACEPTIVE IMPLANT",
    6218: "COMBINED HORMONE ORAL CONTRACEPTIVE PILL",
    6219: "ABSTINENCE",
    6217: "PROGESTIN PILLS",
    6700: "TUBAL LIGATION",
    6701: "VASECTOMY",
    5841: "HERBAL TRADITIONAL MEDICATIONS",
    6717: "FEMALE CONDOMS",
    6718: "MALE CONDOMS",
    6725: "EMERGENCY CONTRACEPTIVE PILLS",
    8134: "CONTRACEPTIVE SPONGE",
    5274: "FAMILY PLANNING VIA ORAL CONTRACEPTIVE PILLS",
    8300: "LACTATIONAL AMENORRHEA METHOD",
    9510: "3-YEAR CONTRACEPTIVE IMPLANT",
    9511: "5-YEAR CONTRACEPTIVE IMPLANT",
    9734: "COPPER INTRAUTERINE DEVICE",
    9735: "HORMONAL INTRAUTERINE DEVICE",
    10956: "CONTRACEPTION METHOD UNDECIDED",
    10817: "NORPLANT (IMPLANTABLE CONTRACEPTIVE",
}

CHEST_FINDINGS = {
    639: "RIGHT LOWER LOBE",
    1115: "NORMAL",
    1116: "ABNORMAL",
    5115: "DIMINISHED BREATH SOUNDS",
    5116: "BRONCHIAL BREATH SOUNDS",
    5127: "CREPITATIONS",
    5134: "LEFT LOWER LOBE",
    5138: "DULLNESS TO PERCUSSION",
    5139: "LEFT",
    5141: "RIGHT",
    5181: "RHONCHI",
    5209: "WHEEZE",
    5622: "OTHER",
    1107: "NONE",
    2398: "PERIHILAR",
    2399: "BILATERAL",
    576: "DIFFUSE (576)",
    5119: "RIGHT UPPER LOBE (5119)",
    5132: "LEFT UPPER LOBE",
}

GENITOURINARY_FINDINGS = {
    1115: "NORMAL",
    1116: "ABNORMAL",
    1118: "NOT DONE",
    2186: "SIGN OF SEXUAL ABUSE",
    864: "GENITAL SORES",
    6334: "FEMALE GENITAL MUTILATION",
    1447: "GENITAL WARTS",
    5993: "VAGINAL DISCHARGE",
    8998: "RUPTURE OF MEMBRANES",
    1489: "VAGINAL BLEEDING",
    8417: "POLYURIA",
    6261: "SIGNS OF LABOR",
}

CHEST_XRAY_RESULTS = {
    1115: "NORMAL",
    1136: "PULMONARY EFFUSION",
    1137: "MILIARY CHANGES",
    5158: "EVIDENCE OF CARDIAC ENLARGEMENT",
    6049: "INFILTRATE",
    6050: "DIFFUSE NON-MILIARY CHANGES",
    6052: "CAVITARY LESION",
    1116: "ABNORMAL",
    1118: "NOT DONE",
    10765: "ABNORMAL CHEST X-RAY",
}

SPUTUM_SMEAR_RESULTS = {
    1304: "POOR SAMPLE QUALITY",
    664: "NEGATIVE",
    703: "POSITIVE",
    2303: "3+",
    2302: "2+",
    2301: "1+",
    1138: "INDETERMINATE",
    1116: "ABNORMAL",
    1118: "NOT DONE",
    9047: "SCANTY",
}

GENEXPERT_RESULTS = {
    703: "POSITIVE",
    664: "NEGATIVE",
    1304: "POOR SAMPLE QUALITY",
    1138: "INDETERMINATE",
}

TB_SCREENING_RESULTS = {
    1107: "No Signs",
    6176: "On TB treatment",
    6971: "Suspect",
    6137: "Confirmed",
    1118: "Not assessed",
}

TRACING_METHODS = {1555: "Phone follow up", 7066: "Home visit"}

TRACING_OUTCOMES = {1065: "Contact", 1066: "No Contact"}

CAUSES_OF_DEATH = {
    58: "TUBERCULOSIS",
    6483: "CANCER",
    123: "Infectious and parasitic disease (malaria, typhoid, cholera)",
    10365: "NON INFECTIOUS HIV RELATED DISEASE",
    903: "Other natural causes (heart disease, diabetes, hypertension)",
    1572: "Non-natural causes (accident, murder, suicide, war, trauma)",
}

OVC_EXIT_REASONS = {
    8204: "Graduated",
    11292: "Attrition",
    10119: "Transfer out",
    8640: "Wrong enrollment",
}

VACCINES = {
    11900: "ASTRAZENECA",
    11901: "JOHNSON AND JOHNSON",
    11902: "MODERNA",
    11903: "PFIZER",
    11904: "SPUTNIK",
    11905: "SINOPHARM",
    1067: "UNKNOWN",
}

VACCINATION_STATUSES = {11907: "Partially Vaccinated", 2208: "Fully Vaccinated"}

VACCINATION_VERIFICATION_LABELS = {2300: "Yes"}

DEPRESSION_FREQUENCIES = {
    0: "Not at all",
    1: "Several days",
    2: "More than half",
    3: "Nearly everyday",
}

# Inclusive score ranges.
DEPRESSION_BANDS = {
    (0, 4): "Depression unlikely",
    (5, 9): "Mild depression",
    (10, 14): "Moderate depression",
    (15, 19): "Moderate severe depression",
    (20, 27): "Severe depression",
}

MISSED_DOSE_FREQUENCIES = {
    0.0: "Never/Rarely",
    0.25: "Once in a while",
    0.5: "Sometimes",
    0.75: "Usually",
    1.0: "All the time",
}

# Inclusive score ranges.
ADHERENCE_BANDS = {(0, 0.25): "Good", (0.5, 2): "Inadequate", (3, 8): "Poor"}

DRINKING_FREQUENCIES = {
    1090: "Never",
    1091: "Monthly or less",
    1092: "2 to 4 times a month",
    1093: "2 to 3 times a week",
    1094: "4 or More Times a Week",
    1095: "4 or More Times a Week",
}

CONTACT_SEXES = {1: "Male", 2: "Female"}

MARITAL_STATUSES = {
    5555: "Married monogamous",
    6290: "Married polygamous",
    1058: "Divorced",
    1059: "Widowed",
    1057: "Single",
    1175: "N/A (Child)",
}

RELATIONSHIPS = {
    970: "Mother",
    971: "Father",
    972: "Sibling",
    1565: "Child",
    1669: "Sexual partner-spouse",
    1670: "Sexual partner-other",
    7246: "Co-wife",
    105: "Injectable drug user",
}

VIOLENCE_FINDINGS = {
    9303: "Sexual",
    1789: "Physical",
    7020: "Emotional",
    1107: "No IPV",
    1175: "N/A (Child)",
}

REFERRAL_APPROACHES = {
    11734: "Dual referral",
    11733: "Provider referral",
    9025: "Contract referral",
    10648: "Passive referral",
}
