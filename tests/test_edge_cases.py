"""Hand-computed cases on small tables built in the test; each states the
value the rule gives, so a misreading shared by the query and its SQL
statement still shows."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from fleetgold.schemas import INPUT_SCHEMAS

# Lien documents, lenders and companies below are invented for the tests.
FOCAL = "970100001"


def lien(spark, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS["liens"])


def doc(holders, amount="100"):
    roles = ",".join(
        '{"rollegruppetype":"rollegruppe.rett","rolleinnehaver":{"navn":%s,'
        '"organisasjonsnummer":%s}}' % (
            "null" if n is None else f'"{n}"', "null" if i is None else f'"{i}"')
        for n, i in holders)
    roles += (',' if holders else '') + \
        '{"rollegruppetype":"rollegruppe.forp","rolleinnehaver":{"navn":"Debtor AS"}}'
    belop = "[]" if amount is None else f'[{{"belop":{amount},"valuta":"NOK"}}]'
    return '{"krav":{"belop":%s},"roller":[%s]}' % (belop, roles)


def ledger(spark, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS["ledger"])


def landings(spark, rows):
    base = dict(line_id=1, seddel_id=1, fartoy_id="3000000001", fangstar="2024",
                radiokallesignal_seddel="LAB1", fartoynavn="Note name", lengdegruppe="LG1",
                redskap_hovedgruppe="Garn", rundvekt=0.0, fangstverdi=0.0,
                siste_fangstdato=date(2024, 3, 1), art="Torsk", besetning=2,
                bruttotonnasje_annen=10.0, registered_at=datetime(2024, 3, 2), year=2024)
    full = [{**base, "line_id": i, **r} for i, r in enumerate(rows)]
    cols = [f.name for f in INPUT_SCHEMAS["landings"].fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full],
                                 INPUT_SCHEMAS["landings"])


def vessels(spark, rows):
    base = dict(vessel_id=3000000001, snapshot_date=date(2026, 12, 31), orgnr="810000001",
                name="Reg name", radio_call_sign="LAB1", municipality_code="1804", length=12.0,
                engine_power_kw=100.0, tonnage_gt=20.0, build_year=2000, rebuild_year=None)
    full = [{**base, **r} for r in rows]
    cols = [f.name for f in INPUT_SCHEMAS["vessels"].fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full],
                                 INPUT_SCHEMAS["vessels"])


def staging_schema(spark):
    return ("fartoy_id string, orgnr string, year int, callsign string, vessel_name string, "
            "length_group string, gear_types string, primary_gear string, catch_tonnes double, "
            "catch_value_knok double, landing_days long, n_species long, max_crew int, gt double")


def test_lien_quarantine_lists_each_problem(spark, scratch):
    from fleetgold.plans.audits import quarantine_liens
    # Documents below are made up for the test, one of them deliberately broken.
    liens = lien(spark, [
        ("810000001", "D1", doc([("Alpha Finans", FOCAL)])),
        ("810000002", "D2", None),
        ("810000003", "D3", "{broken"),
        ("810000004", "D4", '{"krav":{"belop":[]}}'),
        ("810000005", "D5", '{"krav":{"belop":[{"belop":"abc"}]},"roller":[]}'),
        ("810000006", "D6", '{"krav":{"belop":[{"belop":7}]},"roller":{"x":1}}'),
    ])
    got = sorted((r.dokumentnummer, r.problem)
                 for r in quarantine_liens(liens, str(scratch / "q")).collect())
    assert got == [("D2", "null_json"), ("D3", "malformed"), ("D4", "no_amount"),
                   ("D4", "no_roles"), ("D5", "bad_amount"), ("D5", "no_rights_holder"),
                   ("D6", "no_roles")]


def test_schema_check_reports_and_fails_on_a_mistyped_column(spark, scratch, data_dir):
    import shutil
    from fleetgold.plans.audits import SchemaMismatch, input_schema_check
    from fleetgold.sources.tables import InputTables
    for name in INPUT_SCHEMAS:
        if name != "ais_stats":
            shutil.copy(data_dir / "sf0.001" / f"{name}.parquet", scratch / f"{name}.parquet")
    bad = spark.read.parquet(str(data_dir / "sf0.001" / "ais_stats.parquet")) \
        .withColumn("ais_days", F.col("ais_days").cast("string")).withColumn("note", F.lit("x"))
    bad.write.parquet(str(scratch / "ais_stats.parquet"))
    report = scratch / "report"
    with pytest.raises(SchemaMismatch, match="ais_stats.ais_days"):
        input_schema_check(spark, InputTables(spark, str(scratch)), str(report))
    rows = {(r.table_name, r.column_name): r for r in spark.read.parquet(str(report)).collect()}
    assert rows[("ais_stats", "ais_days")].found_type == "string"
    assert rows[("ais_stats", "note")].expected_type is None
    assert rows[("vessels", "vessel_id")].ok
