"""Declared input schemas and published column orders.

Each input is read with its declared ``StructType`` so that the plan never
depends on what a file footer happens to say; :func:`fleetgold.plans.audits.
input_schema_check` compares the declaration with what the files hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "vessels": _schema(
        ("vessel_id", L), ("snapshot_date", DATE), ("orgnr", S), ("name", S),
        ("radio_call_sign", S), ("municipality_code", S), ("length", D),
        ("engine_power_kw", D), ("tonnage_gt", D), ("build_year", I),
        ("rebuild_year", I),
    ),
    "landings": _schema(
        ("line_id", L), ("seddel_id", L), ("fartoy_id", S), ("fangstar", S),
        ("radiokallesignal_seddel", S), ("fartoynavn", S), ("lengdegruppe", S),
        ("redskap_hovedgruppe", S), ("rundvekt", D), ("fangstverdi", D),
        ("siste_fangstdato", DATE), ("art", S), ("besetning", I),
        ("bruttotonnasje_annen", D), ("registered_at", TS), ("year", I),
    ),
    "ais_stats": _schema(
        ("orgnr", S), ("ais_days", L), ("n_positions", L),
        ("positions_underway", L), ("ais_first_seen", TS), ("ais_last_seen", TS),
    ),
    "live_positions": _schema(
        ("mmsi", L), ("latitude", D), ("longitude", D), ("sog", D),
        ("nav_status", I), ("captured_at", TS),
    ),
    "nsr": _schema(
        ("mmsino", L), ("callsign", S), ("shipname", S), ("shiptype", I),
        ("source_file", S),
    ),
    "liens": _schema(("orgnr", S), ("dokumentnummer", S), ("full_json", S)),
    "financials": _schema(
        ("OffentligNr", D), ("Regnskapsar", I), ("RegnskapstypeKode", S),
        ("TotaleInntekter", D), ("SumDriftskostnader", D), ("Driftsresultat", D),
        ("Arsresultat", D), ("SumEiendeler", D), ("SumEK", D), ("Lonnskostnad", D),
    ),
    "ledger": _schema(
        ("event_id", L), ("orgnr", S), ("data_source", S), ("summary", S),
        ("valid_time", TS), ("file_date", DATE),
    ),
}

INPUT_NAMES: tuple[str, ...] = tuple(INPUT_SCHEMAS)

# Columns that some downstream job reads; a missing or mistyped one stops a run.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "vessels": ("vessel_id", "snapshot_date", "orgnr", "name", "radio_call_sign",
                "municipality_code", "length", "engine_power_kw", "tonnage_gt",
                "build_year", "rebuild_year"),
    "landings": ("fartoy_id", "fangstar", "radiokallesignal_seddel", "fartoynavn",
                 "lengdegruppe", "redskap_hovedgruppe", "rundvekt", "fangstverdi",
                 "siste_fangstdato", "art", "besetning", "bruttotonnasje_annen",
                 "year"),
    "ais_stats": ("orgnr", "ais_days", "n_positions", "positions_underway",
                  "ais_first_seen", "ais_last_seen"),
    "live_positions": ("mmsi", "latitude", "longitude", "sog", "nav_status",
                       "captured_at"),
    "nsr": ("mmsino", "callsign", "source_file"),
    "liens": ("orgnr", "dokumentnummer", "full_json"),
    "financials": ("OffentligNr", "Regnskapsar", "RegnskapstypeKode",
                   "TotaleInntekter", "SumDriftskostnader", "Driftsresultat",
                   "Arsresultat", "SumEiendeler", "SumEK", "Lonnskostnad"),
    "ledger": ("orgnr", "data_source", "summary", "valid_time", "file_date"),
}

AIS_COLS = ["ais_days", "n_positions", "positions_underway", "ais_first_seen",
            "ais_last_seen"]
LIVE_COLS = ["live_lat", "live_lon", "live_sog", "live_nav_status",
             "live_captured_at"]
BANK_COLS = ["bank_segment", "dnb_belop", "other_belop", "n_liens",
             "other_bank_names"]
FIN_COLS = ["revenue_knok", "costs_knok", "ebitda_knok", "net_income_knok",
            "total_assets_knok", "equity_knok", "wage_cost_knok"]
PEER_COLS = ["ref_n_vessels", "ref_catch_p25", "ref_catch_p50", "ref_catch_p75",
             "ref_value_p50", "ref_landing_days_p50"]
EVENT_COLS = ["latest_vessel_event", "latest_vessel_event_ts",
              "latest_roller_event", "latest_roller_event_ts",
              "latest_enheter_event", "latest_enheter_event_ts",
              "latest_kunngj_event", "latest_kunngj_event_ts", "kunngj_count_60d"]

CATCH_AGG_COLS = ["fartoy_id", "orgnr", "year", "callsign", "vessel_name",
                  "length_group", "gear_types", "primary_gear", "catch_tonnes",
                  "catch_value_knok", "landing_days", "n_species", "max_crew", "gt"]

FLEET_PANEL_COLS = CATCH_AGG_COLS + AIS_COLS + FIN_COLS + LIVE_COLS + BANK_COLS

PORTFOLIO_COLS = (
    ["vessel_id", "orgnr", "vessel_name", "callsign", "mmsi", "municipality_code",
     "length", "build_year", "rebuild_year", "engine_power_kw", "gt", "vessel_age",
     "length_group", "gear_types", "primary_gear", "catch_tonnes",
     "catch_value_knok", "landing_days", "n_species", "max_crew", "prior_catch",
     "prior_value", "prior_days", "yoy_catch_pct", "cpue", "nok_per_tonne"]
    + AIS_COLS + LIVE_COLS
    + [c for c in FIN_COLS if c != "costs_knok"]
    + ["prior_net_income_knok"] + BANK_COLS + PEER_COLS
    + ["vs_ref_catch_ratio"] + EVENT_COLS
)

CAPACITY_COLS = ["year", "length_group", "gear_type", "n_vessels",
                 "avg_catch_tonnes", "avg_catch_value_knok", "avg_landing_days",
                 "avg_ais_das", "cpue_tonnes_per_das", "avg_revenue_knok",
                 "avg_ebitda_knok", "avg_net_income_knok", "avg_species_count",
                 "avg_crew"]

GOLD_TABLES: dict[str, list[str]] = {
    "fleet_panel": FLEET_PANEL_COLS,
    "portfolio_vessel": PORTFOLIO_COLS,
    "capacity_utilization": CAPACITY_COLS,
}
