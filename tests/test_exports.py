"""Tests for export options. The default output is compared against SQL elsewhere."""

from hashlib import md5
from pathlib import Path

import pytest

from careloom.exports import screenings, support, treatment
from careloom.exports.definition import UploadContext, ExportVariants
from careloom.extracts.visits import VISITS, visit_extract
from careloom.plans.export_pack import write_pack
from careloom.plans.uploads import EXPORTS_BY_NAME, upload_changes
from careloom.settings import Settings
from careloom.sources.catalog import SourceError, Sources
from careloom.storage.table import Table
from tests.clinic import (
    at,
    encounter,
    form,
    create_df,
    make_observation,
    person,
    values,
    visit,
    write_table,
)


def test_exports_all_rows_when_batch_is_none(spark, clinic):
    unmapped_visit = visit(3, 3, visit_type=23, last_non_transit_location_id=4)
    source_dir = clinic(
        hiv_summary=[visit(1, 1), visit(2, 2, location_id=3), unmapped_visit]
    )
    result = treatment.export_adverse_events(spark, source_dir, batch=None)
    assert values(result, "SiteCode", by="PatientPK") == [100, 300, None]


def test_disabled_export_writes_columns_but_no_rows(spark, clinic, warehouse):
    source_dir = clinic(hiv_summary=[visit(1, 1)])
    screenings.export_ipt(
        spark, source_dir, target_dir=warehouse.folder.path, enabled=False
    )
    written_df = spark.read.parquet(screenings.TB_PREVENTION.folder(warehouse, 4).path)
    assert tuple(written_df.columns) == screenings.TB_PREVENTION.columns
    assert written_df.isEmpty()


def test_export_overwrites_previous_output(spark, clinic, warehouse):
    source_dir = clinic(hiv_summary=[visit(1, 1), visit(2, 2)])
    target_dir = warehouse.folder.path
    visit_extract(spark, source_dir, target_dir=target_dir)
    for _ in range(2):
        treatment.export_visits(spark, source_dir, target_dir=target_dir)
        write_pack(
            warehouse, Sources(spark, source_dir)["site_location"], [treatment.VISITS]
        )
    output_dir = treatment.VISITS.folder(warehouse, 4).path
    for recursive in (False, True):
        written_df = spark.read.parquet(output_dir, recursiveFileLookup=recursive)
        assert values(written_df, "VisitID") == [1, 2]


def test_export_reuses_published_extract_unless_stale(spark, clinic, warehouse):
    source_dir = clinic(hiv_summary=[visit(1, 1), visit(2, 2)])
    target_dir = warehouse.folder.path
    visit_extract(spark, source_dir, target_dir=target_dir)
    table = VISITS.table(warehouse)
    table.publish(table.read().where("VisitID = 2"), table.tags())

    def export_visit_ids() -> list:
        return values(
            treatment.export_visits(spark, source_dir, target_dir=target_dir), "VisitID"
        )

    assert export_visit_ids() == [2]
    write_table(Path(source_dir) / "hiv_summary.parquet", "hiv_summary", [visit(3, 3)])
    assert export_visit_ids() == [3]


def test_changes_are_uploaded_exactly_once_after_failure(
    spark, clinic, warehouse, monkeypatch
):
    def upload(*visit_rows: dict) -> list:
        sources = Sources(spark, clinic(hiv_summary=visit_rows))
        VISITS.publish(
            sources, warehouse, Settings(run_at=at(f"2023-04-0{len(visit_rows)}"))
        )
        changes_df = upload_changes(
            "export_visits", 4, warehouse, sources["site_location"]
        )
        return values(changes_df, "VisitID", "Adherence", "Action")

    initial_rows = [visit(1, 1), visit(2, 2), visit(3, 3, cur_arv_adherence="poor")]
    assert [action for *_, action in upload(*initial_rows)] == ["inserted"] * 3
    updated_rows = [
        initial_rows[0],
        visit(2, 2, cur_arv_adherence=""),
        visit(3, 3, location_id=3),
        visit(4, 4),
    ]
    original_publish = Table.publish

    def fail_before_recording_upload(table, *args):
        if "/uploads/" in table.folder.path:
            raise RuntimeError("stopped")
        return original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "publish", fail_before_recording_upload)
        upload(*updated_rows)
    assert upload(*updated_rows) == [
        (2, "", "updated"),
        (3, "poor", "deleted"),
        (4, None, "inserted"),
    ]
    assert upload(*updated_rows) == []


def test_every_export_includes_its_change_detection_key():
    for export in EXPORTS_BY_NAME.values():
        key_columns = {name.lower() for name in export.key or export.source.key}
        assert key_columns <= {name.lower() for name in export.columns}


def test_one_lab_result_per_visit_keeps_latest_result(spark, clinic):
    lab_results = [
        make_observation(obs_id, 1, 856, day, encounter_id=1)
        for obs_id, day in [(11, "2023-04-02"), (12, "2023-04-02"), (13, "2023-04-01")]
    ]
    source_dir = clinic(hiv_summary=[visit(1, 1)], obs=lab_results)
    variants = ExportVariants(one_lab_result_per_visit=True)
    assert values(
        treatment.export_labs(spark, source_dir, variants=variants), "ObsID"
    ) == [12]


def test_one_contact_per_visit_keeps_last_listed_contact(spark, clinic):
    source_dir = clinic(
        hiv_summary=[visit(1, 1)],
        encounter=[encounter(2, 1, 243, "2023-01-01")],
        obs=[
            make_observation(n, 1, 11729, encounter_id=2, obs_group_id=n * 10)
            for n in (1, 2)
        ],
    )
    variants = ExportVariants(one_contact_per_visit=True)
    result = support.export_contacts(spark, source_dir, variants=variants)
    assert values(result, "ObsGroupID") == [20]


def test_audit_columns_include_hashed_ids(spark, clinic, warehouse):
    options = {
        "target_dir": warehouse.folder.path,
        "variants": ExportVariants(with_audit_columns=True),
    }
    screenings.export_ipt(spark, clinic(hiv_summary=[visit(1, 1)]), **options)
    written_df = spark.read.parquet(screenings.TB_PREVENTION.folder(warehouse, 4).path)
    assert values(written_df, "PatientPKHash", "PatientIDHash") == [
        (md5(b"1").hexdigest(), None)
    ]


def test_pharmacy_export_can_be_filtered_to_current_site(spark, clinic):
    visit_rows = [
        visit(1, 1, cur_arv_meds="1"),
        visit(2, 1, cur_arv_meds="1", location_id=3),
    ]
    variants = ExportVariants(dispensed_at_current_site=True)
    source_dir = clinic(hiv_summary=visit_rows)
    result = treatment.export_pharmacy(spark, source_dir, batch=None, variants=variants)
    assert values(result, "VisitID") == [2]


def test_stored_treatment_row_is_excluded_after_patient_changes_site(spark, clinic):
    visit_rows = [
        visit(person_id, person_id, enrollment_date=at("2020-01-01"))
        for person_id in (1, 2)
    ]
    person_rows = [
        person(person_id, birthdate=at("1990-01-01").date()) for person_id in (1, 2)
    ]
    sources = Sources(spark, clinic(hiv_summary=visit_rows, person=person_rows))
    master_df = create_df(spark, [(1, 100), (2, 300)], "PatientPK long, SiteCode int")
    stored_df = treatment.TREATMENT.source.rows(sources)
    result = treatment.TREATMENT.rows(
        stored_df, UploadContext(sources["site_location"], lambda: master_df, [4])
    )
    assert values(result, "PatientPK", "ExpectedReturn") == [(1, at("2023-04-22"))]


def test_covid_export_can_keep_raw_codes(spark, clinic):
    source_dir = clinic(
        hiv_summary=[visit(1, 1)],
        encounter=[encounter(2, 1, 208, "2023-01-01", location_id=3)],
        flat_obs=[form(2, 1, 208, "2023-01-01", "11899=1065")],
    )
    result = screenings.export_covid(
        spark, source_dir, variants=ExportVariants(undecoded_covid=True)
    )
    assert values(result, "SiteCode", "ReceivedCOVID19Vaccine") == [(100, "1065")]


def test_adherence_export_for_all_sites_is_sorted_by_visit_date(spark, sample_dir):
    files = sorted(support.export_adherence(spark, sample_dir, batch=None).inputFiles())
    visit_dates = [
        row.visitDate for file in files for row in spark.read.parquet(file).collect()
    ]
    assert visit_dates and visit_dates == sorted(visit_dates)


def test_adolescent_register_is_deduplicated_by_visit(spark, clinic):
    rows = [
        (1, 100, 7, "corrected", at("2023-02-01")),
        (1, 100, 7, "mistaken", at("2023-01-01")),
        (2, 300, 8, "other batch", None),
        (3, 100, None, "unnumbered", None),
    ]
    schema = """
        PatientPK long, SiteCode int, VisitID long, Remarks string, DateCreated timestamp_ntz
    """
    register_df = create_df(spark, rows, schema)
    result = support.export_adolescent_visits(register_df, clinic())
    assert values(result, "patientPK", "facilityId", "remarks") == [
        (1, 100, "corrected"),
        (3, 100, "unnumbered"),
    ]
    with pytest.raises(SourceError, match="SiteCode"):
        support.export_adolescent_visits(register_df.drop("SiteCode"), clinic())
