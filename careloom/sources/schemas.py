"""Expected schemas of the source tables."""

SCHEMAS = {
    # Raw records.
    "person": """
        person_id bigint, gender string, birthdate date, voided int, date_created timestamp_ntz,
        date_changed timestamp_ntz, date_voided timestamp_ntz,
        names array<struct<given_name: string, family_name: string, voided: int>>,
        addresses array<struct<address1: string, address2: string, voided: int>>,
        attributes array<struct<person_attribute_type_id: int, value: string, voided: int>>
    """,
    "patient_identifier": """
        patient_id bigint, identifier_type int, identifier string, voided int,
        date_created timestamp_ntz, date_voided timestamp_ntz
    """,
    "patient_program": """
        patient_id bigint, program_id int, location_id bigint, date_enrolled timestamp_ntz,
        date_completed timestamp_ntz, voided int, date_created timestamp_ntz
    """,
    "program_voiding": """
        patient_id bigint, program_id int, enrolment_created timestamp_ntz,
        date_voided timestamp_ntz
    """,
    "encounter": """
        encounter_id bigint, patient_id bigint, visit_id bigint, encounter_type int,
        encounter_datetime timestamp_ntz, location_id bigint, program_id int, is_clinical int,
        voided int, date_created timestamp_ntz, date_changed timestamp_ntz
    """,
    "obs": """
        obs_id bigint, person_id bigint, encounter_id bigint, obs_group_id bigint,
        location_id bigint, concept_id int, obs_datetime timestamp_ntz, value_coded int,
        value_numeric double, value_datetime timestamp_ntz, value_text string, value_drug int,
        value_modifier string, order_id bigint, order_date_activated timestamp_ntz,
        order_urgency string, voided int, date_created timestamp_ntz, date_voided timestamp_ntz
    """,
    # Summaries that an upstream system derives from the raw records.
    "flat_obs": """
        encounter_id bigint, person_id bigint, encounter_type int,
        encounter_datetime timestamp_ntz, location_id bigint, obs string,
        date_created timestamp_ntz, max_date_created timestamp_ntz
    """,
    "flat_lab_obs": """
        person_id bigint, location_id bigint, test_datetime timestamp_ntz, obs string,
        date_created timestamp_ntz, max_date_created timestamp_ntz
    """,
    "hiv_summary": """
        encounter_id bigint, person_id bigint, encounter_datetime timestamp_ntz,
        encounter_type int, visit_type int, location_id bigint,
        last_non_transit_location_id bigint, is_clinical_encounter int,
        next_clinical_datetime_hiv timestamp_ntz, enrollment_date timestamp_ntz,
        rtc_date timestamp_ntz, death_date timestamp_ntz, transfer_out_date timestamp_ntz,
        patient_care_status int, scheduled_visit int, arv_first_regimen string,
        arv_first_regimen_start_date timestamp_ntz, arv_start_date timestamp_ntz,
        cur_arv_meds string, cur_arv_line int, cur_arv_line_strict int, cur_arv_adherence string,
        cur_who_stage int, height double, weight double, edd timestamp_ntz, is_pregnant int,
        is_mother_breastfeeding int, on_ipt int, on_tb_tx int, tb_tx_start_date timestamp_ntz,
        tb_tx_stop_reason int, ipt_stop_date timestamp_ntz, vl_1 int, vl_1_date timestamp_ntz,
        vl_2 int, vl_2_date timestamp_ntz, cd4_1 double, cd4_1_date timestamp_ntz,
        date_created timestamp_ntz
    """,
    "infant_summary": """
        encounter_id bigint, person_id bigint, encounter_datetime timestamp_ntz,
        mother_person_id bigint, location_id bigint, is_clinical_encounter int,
        next_clinical_datetime_hiv timestamp_ntz,
        hiv_dna_pcr_1 int, hiv_dna_pcr_1_date timestamp_ntz,
        hiv_dna_pcr_2 int, hiv_dna_pcr_2_date timestamp_ntz,
        hiv_dna_pcr_3 int, hiv_dna_pcr_3_date timestamp_ntz,
        hiv_dna_pcr_4 int, hiv_dna_pcr_4_date timestamp_ntz, date_created timestamp_ntz
    """,
    "monthly_snapshot": """
        person_id bigint, end_date date, location_id bigint, status string, on_art_this_month int,
        started_art_this_month int, vl_suppressed_12_month_cohort int, days_since_rtc_date int,
        enrollment_date timestamp_ntz, death_date timestamp_ntz, rtc_date timestamp_ntz
    """,
    # Lookup tables.
    "concept_name": "concept_id int, name string, locale_preferred int, voided int",
    "site_location": """
        location_id bigint, state_province string, mfl_code int, facility string, export_batch int
    """,
}

# Tables that have no change timestamp column.
TABLES_WITHOUT_TIMESTAMPS = ("monthly_snapshot", "concept_name", "site_location")

# The column that holds the person id in each table.
PERSON_ID_COLUMNS = {
    "person": "person_id",
    "patient_identifier": "patient_id",
    "patient_program": "patient_id",
    "program_voiding": "patient_id",
    "encounter": "patient_id",
    "obs": "person_id",
    "flat_obs": "person_id",
    "flat_lab_obs": "person_id",
    "hiv_summary": "person_id",
    "infant_summary": "person_id",
    "monthly_snapshot": "person_id",
}
