"""Generate random source tables that cover edge cases within the source data guarantees.

Values are sampled from short lists of boundary values, so ties and edge cases are common. All
names, numbers and deliberately malformed strings are synthetic test data.
"""

from datetime import date, datetime, timedelta
from itertools import count
from random import Random

from careloom import codebooks
from careloom.settings import month_end
from tests.clinic import SITES, at

PERSON_IDS = range(1, 71)
SKEWED_PERSON_ID = 1
ENCOUNTER_IDS = range(1, 901)

DAYS = """
    1996-12-31 1997-01-01 2021-04-01 2021-12-01 2022-03-31 2022-04-01 2022-04-04 2022-04-30
    2022-05-01 2022-07-30 2022-08-31 2022-09-11 2022-10-01 2022-10-31 2023-01-29 2023-01-30
    2023-02-28 2023-03-04 2023-03-31 2023-04-01 2023-04-02 2023-04-09 2023-04-23 2023-04-24
    2023-04-30 2023-05-01
""".split()
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    timedelta(hours=10),
    timedelta(microseconds=1),
]
ENCOUNTER_TYPES = [
    1,
    1,
    2,
    2,
    21,
    21,
    105,
    106,
    110,
    110,
    129,
    186,
    208,
    208,
    208,
    220,
    243,
]
NAMES = [
    "Ann",
    "ann",
    " Ann",
    "Ashcraft",
    "Pfister",
    "Élodie",
    "O'Hara",
    "Whh",
    "",
    None,
]
IDENTIFIER_VALUES = ["12-345", "12345", "12 345 ", "ab-1", "AB1", "000-00", "", "-"]
REGIMENS = ["1 ## 2", "2##1", "1 ## 2 ## 2", "3 ## 99", "01", " ## ", "3##", "", None]
TEXTS = [
    "",
    " x ",
    "a=b",
    "two\r\nlines",
    "a ## b",
    "wow!",
    "!x",
    'q"\\N\t\\',
    "\\N",
    "ünï",
]
EDGE_CASE_VALUES = [
    "36.5",
    "-2.5",
    "0",
    "1.",
    " 7",
    "1e3",
    "99999999999",
    "LDL",
    "<40",
    "40 copies",
]
DATE_VALUES = ["2023-02-28", "2023-02-30", "0000-00-00", "2023-2-3", "2023-02-28 10:00"]
YES_NO_CONCEPTS = [1065, 1066, 1067]

# Maps the concept ID of each form question to its plausible answers.
ANSWERS_BY_CONCEPT = {
    **dict.fromkeys([374, 7240], [*codebooks.FAMILY_PLANNING_METHODS, 52790]),
    **dict.fromkeys([12, 112], list(codebooks.CHEST_XRAY_RESULTS)),
    **dict.fromkeys([307, 8070], list(codebooks.SPUTUM_SMEAR_RESULTS)),
    **dict.fromkeys(
        [5085, 5086, 5087, 5088, 5092, 5242, 1343, 5573], ["80", "120.5", "1067"]
    ),
    **dict.fromkeys([*range(7806, 7815), *range(10102, 10109), 10485], [0, 1, 2, 3, 4]),
    **dict.fromkeys([10109, 10111], [0, 0.25, 0.3, 0.5, 1, 2.5, 8]),
    **dict.fromkeys([*range(10518, 10533), 7222, 9467], TEXTS),
    **dict.fromkeys(
        [11866, 11565, 11865, 9303, 11867, 6011, 6012, 9600, 1559, 9742],
        YES_NO_CONCEPTS,
    ),
    **dict.fromkeys(
        [11899, 11908, 11909, 11911, 11912, 11916, 11124, 6419, 10304], YES_NO_CONCEPTS
    ),
    **dict.fromkeys([1054, 1972, 7369, 6596, 6096, 1605], [5555, 1057, 1067, 1175]),
    **dict.fromkeys([5096, 9728], DATE_VALUES),
    1123: list(codebooks.CHEST_FINDINGS),
    1126: list(codebooks.GENITOURINARY_FINDINGS),
    1558: list(codebooks.TRACING_METHODS),
    1573: [*codebooks.CAUSES_OF_DEATH, 580],
    1596: list(codebooks.OVC_EXIT_REASONS),
    5319: list(codebooks.DRINKING_FREQUENCIES),
    6174: [6171, 8065, 832, 8061],
    7815: [-1, 4, 5, 14, 19, 27, 28],
    8292: list(codebooks.TB_SCREENING_RESULTS),
}
LAB_VALUES_BY_CONCEPT = dict.fromkeys(
    [856, 730, 5497, 8560], [0, 999, 1000, 5000, 23.7]
)
SINGLE_CONCEPTS = [
    856,
    730,
    5497,
    6042,
    6042,
    2085,
    1120,
    1129,
    10350,
    10359,
    5319,
    7806,
]
DOSE_ANSWERS = {
    10485: [None],
    10958: [None],
    984: [11900, 11903, 1],
    2300: [2208, 11907],
    11906: [2300, 1],
}
CONTACT_ANSWERS = {
    9775: [None],
    11729: [None],
    10981: [6226, 6227],
    1054: [5555, 1057],
    1675: [970, 105],
    11739: [9303, 1107],
    11735: [9025, 11733],
    11740: YES_NO_CONCEPTS,
    11674: YES_NO_CONCEPTS,
    7001: YES_NO_CONCEPTS,
    6042: [1, 2, 3],
}


class _RandomValueGenerator(Random):
    """Generates random column values for the source tables."""

    def one(self, *options):
        return self.choice(options)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def maybe(self, value, probability: float = 0.7):
        return value if self.random() < probability else None

    def flag(self):
        return self.one(1, 1, 0, None)

    def voided(self) -> int:
        return self.choices([0, 1, 2], [20, 3, 1])[0]

    def time(self) -> datetime:
        return at(self.choice(DAYS)) + self.choice(TIMES_OF_DAY)

    def vague_time(self):
        sentinel = self.one(
            None, at("1900-01-01"), at("1900-01-01 08:00"), at("1899-12-31")
        )
        return self.time() if self.random() < 0.7 else sentinel

    def person(self) -> int:
        return SKEWED_PERSON_ID if self.random() < 1 / 3 else self.choice(PERSON_IDS)

    def location(self):
        return self.choices([1, 2, 3, 4, 5, 99, None], [8, 8, 4, 1, 1, 1, 1])[0]

    def number(self) -> str:
        return (
            self.choice(IDENTIFIER_VALUES)
            if self.random() < 0.2
            else f"7-{self.randint(1, 150)}"
        )

    def packed(self, answers: dict, max_entries: int):
        def make_entry() -> str:
            concept = self.choice(list(answers))
            value = self.choice(
                answers[concept] if self.random() < 0.85 else EDGE_CASE_VALUES
            )
            malformed = self.one(
                f"!!0{concept}={value}!!", f"!!7222=x!!{concept}={value}!!", "!!!"
            )
            return f"!!{concept}={value}!!" if self.random() < 0.95 else malformed

        text = " ## ".join(self.some(make_entry, max_entries))
        return self.choices([text, text[:-1], text[:-9], None], [12, 1, 1, 1])[0]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables, skewed so that one person has about a third of the encounters."""
    rng = _RandomValueGenerator(seed)
    encounters = [_make_encounter(rng, encounter_id) for encounter_id in ENCOUNTER_IDS]
    summaries = [_make_summary(rng, row) for row in encounters if rng.random() < 0.8]
    summaries.append({**summaries[0], **_make_current_visit(SKEWED_PERSON_ID)})
    infants = [_make_infant_summary(rng, row) for row in encounters[:200]]
    labs = [_make_packed_labs(rng) for _ in range(400)]
    identifiers = [_make_identifier(rng) for _ in range(220)]
    tables = {
        "person": [
            _person(rng, person_id) for person_id in PERSON_IDS if rng.random() < 0.95
        ],
        "patient_identifier": identifiers + identifiers[:20],
        "patient_program": [_make_enrolment(rng) for _ in range(200)],
        "encounter": [row for row in encounters if rng.random() < 0.95],
        "obs": _make_observations(rng, encounters),
        "flat_obs": [_form(rng, row) for row in encounters if rng.random() < 0.9],
        "flat_lab_obs": labs + labs[:40],
        "hiv_summary": summaries + summaries[:60] + summaries[:1] * 30,
        "infant_summary": infants + infants[:20],
        "monthly_snapshot": _make_monthly_snapshots(rng),
        "concept_name": [_make_concept_name(rng) for _ in range(30)],
        "site_location": [
            *SITES,
            {
                "location_id": 5,
                "mfl_code": 100,
                "facility": "Hill annexe",
                "export_batch": 2,
            },
        ],
    }
    voidings = [
        {
            **row,
            "enrolment_created": row["date_created"],
            "date_voided": rng.maybe(rng.time()),
        }
        for row in tables["patient_program"][::2]
    ]
    return {**tables, "program_voiding": voidings + voidings[:10]}


def _make_current_visit(person_id: int) -> dict:
    return {
        "encounter_id": len(ENCOUNTER_IDS) + 1,
        "person_id": person_id,
        "encounter_datetime": at("2023-05-02"),
        "is_clinical_encounter": 1,
        "next_clinical_datetime_hiv": None,
        "location_id": 1,
        "last_non_transit_location_id": 1,
    }


def _make_audit_fields(rng: _RandomValueGenerator) -> dict:
    """Generate the audit columns. Only voided rows can have a ``date_voided``."""
    created_at, voided_at = sorted([rng.time(), rng.time()])
    voided = rng.voided()
    return {
        "voided": voided,
        "date_created": created_at,
        "date_voided": rng.maybe(voided_at) if voided else None,
    }


def _person(rng: _RandomValueGenerator, person_id: int) -> dict:
    def make_structs(field_a: str, field_b: str, values_a: list, values_b: list):
        def make_struct() -> dict:
            fields = {field_a: rng.choice(values_a), field_b: rng.choice(values_b)}
            return {**fields, "voided": rng.one(0, 0, 0, 1, None)}

        return rng.maybe(rng.some(make_struct, 4), 0.9)

    attributes = ["1", "2", "02", "5622", "TRUE", "farmer", None]
    return {
        "person_id": person_id,
        "gender": rng.one("F", "F", "M", "f", None),
        "birthdate": rng.one(
            date(1980, 5, 5), date(1998, 4, 1), rng.time().date(), None
        ),
        "date_changed": rng.maybe(rng.time()),
        "names": make_structs("given_name", "family_name", NAMES, NAMES),
        "addresses": make_structs("address1", "address2", NAMES, NAMES),
        "attributes": make_structs(
            "person_attribute_type_id", "value", [28, 42, 73], attributes
        ),
        **_make_audit_fields(rng),
    }


def _make_identifier(rng: _RandomValueGenerator) -> dict:
    return {
        "patient_id": rng.choice(PERSON_IDS),
        "identifier_type": rng.one(28, 28, 8, 3, 38),
        "identifier": rng.number(),
        **_make_audit_fields(rng),
    }


def _make_enrolment(rng: _RandomValueGenerator) -> dict:
    return {
        "patient_id": rng.person(),
        "program_id": rng.one(1, 2, 4, 29),
        "location_id": rng.one(1, 195, None),
        "date_enrolled": rng.maybe(rng.time()),
        **_make_audit_fields(rng),
    }


def _make_encounter(rng: _RandomValueGenerator, encounter_id: int) -> dict:
    return {
        "encounter_id": encounter_id,
        "patient_id": rng.person(),
        "encounter_type": rng.choice(ENCOUNTER_TYPES),
        "encounter_datetime": rng.time(),
        "location_id": rng.location(),
        "program_id": rng.one(1, 4, 4, 29, None),
        "is_clinical": rng.flag(),
        "date_changed": rng.maybe(rng.time()),
        **_make_audit_fields(rng),
    }


def _make_encounter_fields(rng: _RandomValueGenerator, encounter: dict) -> dict:
    """Derive a row from an encounter, occasionally with a mismatched ``person_id``."""
    person_id = encounter["patient_id"] if rng.random() < 0.93 else rng.person()
    return {**encounter, "person_id": person_id, "date_created": rng.time()}


def _form(rng: _RandomValueGenerator, encounter: dict) -> dict:
    return {
        **_make_encounter_fields(rng, encounter),
        "obs": rng.packed(ANSWERS_BY_CONCEPT, 90),
        "max_date_created": rng.maybe(rng.time()),
    }


def _make_packed_labs(rng: _RandomValueGenerator) -> dict:
    return {
        "person_id": rng.person(),
        "test_datetime": rng.time(),
        "obs": rng.packed(LAB_VALUES_BY_CONCEPT, 5),
        "date_created": rng.time(),
        "max_date_created": rng.maybe(rng.time(), 0.2),
    }


def _make_summary(rng: _RandomValueGenerator, encounter: dict) -> dict:
    flag_cols = ["is_clinical_encounter", "is_pregnant", "on_ipt", "on_tb_tx"]
    date_cols = [
        "rtc_date",
        "edd",
        "tb_tx_start_date",
        "ipt_stop_date",
        "vl_1_date",
        "cd4_1_date",
    ]
    sentinel_date_cols = [
        "enrollment_date",
        "arv_first_regimen_start_date",
        "arv_start_date",
    ]
    return {
        **_make_encounter_fields(rng, encounter),
        **{name: rng.flag() for name in flag_cols},
        **{name: rng.maybe(rng.time()) for name in date_cols},
        **{name: rng.vague_time() for name in sentinel_date_cols},
        **{
            name: rng.maybe(rng.time(), 0.1)
            for name in ("death_date", "transfer_out_date")
        },
        **{name: rng.one(0, 1000, None) for name in ("vl_1", "vl_2", "cd4_1")},
        **{
            name: rng.one(160.5, -0.5, 3e9, float("nan"), None)
            for name in ("height", "weight")
        },
        "next_clinical_datetime_hiv": rng.maybe(rng.time(), 0.4),
        "visit_type": rng.one(1, 23, 43, 104, None),
        "last_non_transit_location_id": rng.location(),
        "patient_care_status": rng.one(159, 9887, 1, None, None),
        "scheduled_visit": rng.one(1246, 7850, 1, None),
        "arv_first_regimen": rng.choice(REGIMENS),
        "cur_arv_meds": rng.choice(REGIMENS),
        "cur_arv_line": rng.one(1, 2, 3, 4, None),
        "cur_arv_adherence": rng.one("GOOD", "POOR", "", None),
        "cur_who_stage": rng.one(1, 2, 3, None),
    }


def _make_infant_summary(rng: _RandomValueGenerator, encounter: dict) -> dict:
    pcr_cols = [f"hiv_dna_pcr_{number}" for number in (1, 2, 3, 4)]
    return {
        **_make_encounter_fields(rng, encounter),
        **{name: rng.one(703, 664, 1138, None, None, None) for name in pcr_cols},
        **{f"{name}_date": rng.maybe(rng.time()) for name in pcr_cols},
        "mother_person_id": rng.maybe(rng.person(), 0.8),
        "is_clinical_encounter": rng.one(1, 1, 1, 0),
        "next_clinical_datetime_hiv": rng.maybe(rng.time(), 0.2),
    }


def _make_observations(
    rng: _RandomValueGenerator, encounters: list[dict]
) -> list[dict]:
    obs_ids = count(1)

    def make_obs(
        encounter: dict, concept: int, value_coded=None, group_id=None
    ) -> dict:
        return {
            **_make_encounter_fields(rng, encounter),
            **_make_audit_fields(rng),
            "obs_id": next(obs_ids),
            "encounter_id": rng.maybe(encounter["encounter_id"], 0.95),
            "obs_group_id": group_id,
            "concept_id": concept,
            "obs_datetime": rng.time(),
            "value_coded": rng.maybe(value_coded, 0.9),
            "value_numeric": rng.maybe(
                rng.one(1, 1, 1, 2, 2, 0, 2.5, 0.0005, 12345678.9, 3e9)
            ),
            "value_datetime": rng.maybe(rng.time(), 0.5),
            "value_text": rng.maybe(
                rng.number() if concept == 9775 else rng.choice(TEXTS)
            ),
            "value_drug": rng.maybe(7, 0.3),
            "value_modifier": rng.maybe("<", 0.3),
            "order_date_activated": rng.maybe(rng.time()),
            "order_urgency": rng.maybe("STAT"),
        }

    rows = []
    for encounter in encounters:
        for concept in rng.choices(SINGLE_CONCEPTS, k=rng.randint(0, 4)):
            rows.append(make_obs(encounter, concept, rng.randint(1, 6)))
        is_vaccination = encounter["encounter_type"] == 208
        answers = DOSE_ANSWERS if is_vaccination else CONTACT_ANSWERS
        for _ in range(
            rng.randint(0, 4) if encounter["encounter_type"] in (1, 208, 243) else 0
        ):
            parent_obs = make_obs(
                encounter, rng.one(1390, 1390, 1944) if is_vaccination else 1
            )
            rows.append(parent_obs)
            for concept in rng.choices(list(answers), k=len(answers) + 3):
                value_coded = rng.choice(answers[concept])
                rows.append(
                    make_obs(encounter, concept, value_coded, parent_obs["obs_id"])
                )
    return rows


def _make_monthly_snapshots(rng: _RandomValueGenerator) -> list[dict]:
    end_dates = [month_end(date(2023, 4, 1), -lag) for lag in (0, 1, 2, 4, 12)] + [
        date(2023, 4, 15)
    ]
    flag_cols = [
        "on_art_this_month",
        "started_art_this_month",
        "vl_suppressed_12_month_cohort",
    ]
    date_cols = ["enrollment_date", "death_date", "rtc_date"]
    return [
        {
            "person_id": person_id,
            "end_date": end_date,
            "location_id": rng.location(),
            "status": rng.one("active", "ACTIVE", "Dead", "transfer_out", "ltfu", None),
            "days_since_rtc_date": rng.one(-91, -90, -89, None),
            **{name: rng.flag() for name in flag_cols},
            **{name: rng.maybe(rng.time()) for name in date_cols},
        }
        for person_id in PERSON_IDS
        for end_date in end_dates
        if rng.random() < 0.8
    ]


def _make_concept_name(rng: _RandomValueGenerator) -> dict:
    return {
        "concept_id": rng.one(1, 2, 3, 4, 5, 5622),
        "name": rng.one("Zinc", "zinc", "Ébène", "AZT", "A | B", ""),
        "locale_preferred": rng.flag(),
        "voided": rng.voided(),
    }
