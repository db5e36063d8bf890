"""Runnable queries: each takes a Spark session and the folder holding the
input tables and returns a DataFrame.

``Inputs`` wires the readers to the transforms once per call, so a query that
needs the vessel-year catch or the lender segments builds them from the same
scans. A roll-up that a query uses more than once is stored in the shared
checkpoint folder and read from there.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold import pipeline
from fleetgold.config import DEFAULT, FleetParams
from fleetgold.plans import audits, credit_model, gold, history, matching, registry, reports, sketches, staging
from fleetgold.runtime import materialize, run_folder
from fleetgold.sources import InputTables, selection, sinks


class Inputs:
    """Inputs and shared intermediate tables for one query."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 params: FleetParams = DEFAULT, locations=None):
        self.spark = spark
        self.params = params
        self.tables = InputTables(spark, tables_dir, locations)

    @cached_property
    def vessels(self) -> DataFrame:
        return self.tables.vessels()

    @cached_property
    def registry(self) -> DataFrame:
        return staging.registry(self.vessels)

    @cached_property
    def owned_registry(self) -> DataFrame:
        return staging.owned_registry(self.vessels)

    @cached_property
    def landings(self) -> DataFrame:
        return self.tables.landings(self.params.catch_year_list)

    @cached_property
    def catch(self) -> DataFrame:
        return staging.catch_agg(self.landings, self.vessels, self.params)

    @cached_property
    def stored_catch(self) -> DataFrame:
        """The catch roll-up for queries that use it more than once."""
        return materialize(self.catch, run_folder(self.spark, "catch_agg"))

    @cached_property
    def fin(self) -> DataFrame:
        return staging.finstat_clean(self.tables.financials(), self.params)

    @cached_property
    def banks(self) -> DataFrame:
        return staging.bank_segments(self.tables.liens(), self.params)

    @cached_property
    def events(self) -> DataFrame:
        return staging.latest_events(self.tables.ledger(), self.params)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return staging.callsign_crosswalk(self.tables.nsr(), self.params)

    @cached_property
    def peers(self) -> DataFrame:
        return staging.ref_groups(self.stored_catch, self.params)

    @cached_property
    def ais(self) -> DataFrame:
        return self.tables.ais_stats()

    @cached_property
    def live(self) -> DataFrame:
        return self.tables.live_positions()

    @cached_property
    def panel(self) -> DataFrame:
        return gold.fleet_panel(self.catch, self.ais, self.fin, self.crosswalk,
                                self.live, self.banks)

    @cached_property
    def portfolio(self) -> DataFrame:
        return gold.portfolio_vessel(self.owned_registry, self.stored_catch, self.ais, self.live,
                                     self.crosswalk, self.fin, self.banks, self.peers,
                                     self.events, self.params)

    @cached_property
    def capacity(self) -> DataFrame:
        return gold.capacity_utilization(self.panel)


#: For queries about the current catch year alone, or with the one before it:
#: no other year of landings is read.
CURRENT = replace(DEFAULT, catch_years=(DEFAULT.current_year, DEFAULT.current_year))
RECENT = replace(DEFAULT, catch_years=(DEFAULT.prior_year, DEFAULT.current_year))


# ---------------------------------------------------------------------------
# Intermediate tables

def finstat_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-R accounts 2020-2024 with a 9-digit company id, in thousand NOK."""
    return Inputs(spark, tables_dir).fin


def bank_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per debtor company: focal and other lender flags, amounts, liens, lender names."""
    return Inputs(spark, tables_dir).banks


def lien_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rights holder of each lien, with claim amount and lender class."""
    i = Inputs(spark, tables_dir)
    return staging.lien_holders(i.tables.liens(), i.params)


def latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest event per company and register over the last 60 daily ledger files."""
    return Inputs(spark, tables_dir).events


def catch_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines 2020-2025 rolled up per vessel id, owner, year and call sign."""
    return Inputs(spark, tables_dir).catch


def ref_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact peer benchmarks per length group and gear over owned 2024 catch."""
    return Inputs(spark, tables_dir, CURRENT).peers


def ref_groups_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer quartiles from mergeable sketches, for very large peer groups."""
    i = Inputs(spark, tables_dir, CURRENT)
    return staging.ref_groups_approx(i.catch, i.params)


def callsign_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct MMSI / call sign pairs from the five largest radio files."""
    return Inputs(spark, tables_dir).crosswalk


# ---------------------------------------------------------------------------
# Published tables and their per-vessel views

def fleet_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Owned vessel-year catch with AIS activity, accounts, position and lender
    segment, replacing the table in ``out_dir``."""
    return sinks.replace_table(Inputs(spark, tables_dir).panel, out_dir or run_folder(spark, "fleet_panel"),
                               "fleet_panel", pipeline.utc_now())


def capacity_utilization(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vessel counts and averages per year, length group and gear, ordered,
    replacing the table in ``out_dir``."""
    table = sinks.replace_table(Inputs(spark, tables_dir).capacity, out_dir or run_folder(spark, "capacity_utilization"),
                                "capacity_utilization", pipeline.utc_now())
    return table.orderBy(*gold.capacity_order())


def portfolio_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every owned registry vessel with catch, KPIs, accounts, liens, peers and events."""
    return Inputs(spark, tables_dir, RECENT).portfolio


def vessel_current_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned vessels with 2024 and 2023 catch and catch growth."""
    i = Inputs(spark, tables_dir, RECENT)
    return gold.vessel_current_prior(i.owned_registry, i.stored_catch, i.fin, i.params)


def vessel_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned vessels: age, catch per company AIS day, value per tonne."""
    i = Inputs(spark, tables_dir, CURRENT)
    return gold.vessel_kpis(i.owned_registry, i.catch, i.ais, i.params)


def vessel_peer_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned vessels with 2024 catch against their peer benchmarks."""
    i = Inputs(spark, tables_dir, CURRENT)
    return gold.vessel_peer_compare(i.owned_registry, i.stored_catch, i.peers, i.params)


def vessel_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last AIS position of owned vessels via call sign and MMSI."""
    i = Inputs(spark, tables_dir)
    return gold.vessel_position(i.owned_registry, i.crosswalk, i.live)


def vessel_accounts_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner's 2024 accounts on each owned vessel."""
    i = Inputs(spark, tables_dir)
    return gold.vessel_accounts_current(i.owned_registry, i.fin, i.params)


def vessel_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest register events of each owned vessel's owner."""
    i = Inputs(spark, tables_dir)
    return gold.vessel_events(i.owned_registry, i.events)


# ---------------------------------------------------------------------------
# Reports

def fleet_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet catch, value, vessels and owners per catch year."""
    return reports.fleet_year_totals(Inputs(spark, tables_dir).catch)


def catch_by_species_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, value, lines and vessels per species and catch year."""
    i = Inputs(spark, tables_dir)
    return reports.catch_by_species_year(i.landings, i.params)


def price_per_tonne_by_gear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed value per summed tonne per year and main gear."""
    return reports.price_per_tonne_by_gear(Inputs(spark, tables_dir).catch)


def unmatched_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch whose call sign finds no current registry vessel, per year."""
    i = Inputs(spark, tables_dir)
    return reports.unmatched_landings(i.landings, i.registry, i.params)


def duplicate_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines stored more than once, with their copy count."""
    return reports.duplicate_landing_lines(Inputs(spark, tables_dir).tables.landings())


def landings_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines registered after their catch year closed, per year."""
    return reports.landings_late_rows(Inputs(spark, tables_dir).tables.landings())


def top_vessels_by_catch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest 2024 catches per length group."""
    i = Inputs(spark, tables_dir, CURRENT)
    return reports.top_vessels_by_catch(i.catch, i.params)


def peer_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned 2024 rows placed below, within or above their peer quartiles."""
    i = Inputs(spark, tables_dir, CURRENT)
    return reports.peer_band(i.stored_catch, i.peers, i.params)


def lapsed_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels with 2023 catch and none in 2024."""
    i = Inputs(spark, tables_dir, RECENT)
    return reports.lapsed_vessels(i.catch, i.params)


def vessel_catch_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel id, tonnes of each catch year side by side."""
    i = Inputs(spark, tables_dir)
    return reports.vessel_catch_by_year(i.catch, i.params)


def owner_catch_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's share of the year's catch, ranked."""
    return reports.owner_catch_share(Inputs(spark, tables_dir).catch)


def distinct_vessels_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vessels and species per catch year."""
    i = Inputs(spark, tables_dir)
    return reports.distinct_vessels_approx(i.landings, i.params)


def catch_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tonnes, value and notes per year, catch month and species."""
    i = Inputs(spark, tables_dir)
    return reports.catch_seasonality(i.landings, i.params)


def note_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-note lines rolled up to whole notes."""
    return reports.note_totals(Inputs(spark, tables_dir).tables.landings())


def owner_bank_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lender segment of every vessel-owning company."""
    i = Inputs(spark, tables_dir)
    return reports.owner_bank_segment(i.registry, i.banks)


def owner_portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: fleet size and length, 2024 catch, lender segment."""
    i = Inputs(spark, tables_dir, CURRENT)
    return reports.owner_portfolio_summary(i.registry, i.catch, i.banks, i.params)


def lender_exposure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies and lien amounts per lender segment."""
    return reports.lender_exposure_summary(Inputs(spark, tables_dir).banks)


def other_lender_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-focal lenders ranked by the amounts they hold rights to."""
    i = Inputs(spark, tables_dir)
    return reports.other_lender_ranking(staging.lien_holders(i.tables.liens(), i.params))


def lender_catch_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lender: debtor companies and the 2024 catch of their vessels."""
    i = Inputs(spark, tables_dir, CURRENT)
    return reports.lender_catch_exposure(staging.lien_holders(i.tables.liens(), i.params),
                                         i.catch, i.params)


def segment_by_length_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned 2024 vessels per length group and lender segment."""
    i = Inputs(spark, tables_dir, CURRENT)
    return reports.segment_by_length_group(i.catch, i.banks, i.params)


def focal_portfolio_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned vessels whose owner has a focal lien, with 2024 catch."""
    i = Inputs(spark, tables_dir, CURRENT)
    return reports.focal_portfolio_vessels(i.registry, i.catch, i.banks, i.params)


def owner_year_catch_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and year: catch next to revenue and net result."""
    i = Inputs(spark, tables_dir)
    return reports.owner_year_catch_revenue(i.catch, i.fin)


def accounts_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year revenue growth and net result per company."""
    return reports.accounts_yoy(Inputs(spark, tables_dir).fin)


def distressed_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Focal-lender debtors with negative equity, a loss or an announcement."""
    i = Inputs(spark, tables_dir)
    return reports.distressed_borrowers(i.banks, i.fin, i.events, i.params)


def duplicate_registry_callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call signs held by two or more current registry vessels."""
    return reports.duplicate_registry_callsigns(Inputs(spark, tables_dir).registry)


def multi_mmsi_callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call signs linked to two or more MMSIs in the crosswalk."""
    return reports.multi_mmsi_callsigns(Inputs(spark, tables_dir).crosswalk)


def ais_activity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positions under way and observed span per AIS record."""
    return reports.ais_activity_share(Inputs(spark, tables_dir).ais)


def owned_vessels_without_catch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned vessels without a 2024 catch row under their owner."""
    i = Inputs(spark, tables_dir, CURRENT)
    return reports.owned_vessels_without_catch(i.registry, i.catch, i.params)


def fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the duplicate keys that multiply panel and portfolio rows."""
    i = Inputs(spark, tables_dir)
    return reports.fanout_audit(i.crosswalk, i.registry, i.fin, i.ais, i.live)


def kunngj_count_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct announcements per company in the last 60 daily files."""
    i = Inputs(spark, tables_dir)
    return reports.kunngj_count_trailing(staging.trailing_ledger(i.tables.ledger(), i.params),
                                         i.params)


def ledger_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, events and companies per daily file and source."""
    return reports.ledger_daily_counts(Inputs(spark, tables_dir).tables.ledger())


def late_ledger_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that arrived in a file after the day they became valid."""
    return reports.late_ledger_events(Inputs(spark, tables_dir).tables.ledger())


# ---------------------------------------------------------------------------
# Input selection, audits and registry history

def registry_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest registry snapshot."""
    return registry.registry_latest_snapshot(Inputs(spark, tables_dir).vessels)


def landings_year_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines of storage years 2020-2025, partitions pruned."""
    return Inputs(spark, tables_dir).landings


def nsr_largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest radio station files, ranked."""
    i = Inputs(spark, tables_dir)
    return selection.largest_files(i.tables.nsr(), i.params.crosswalk_files)


def ledger_trailing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of the 60 newest daily files."""
    i = Inputs(spark, tables_dir)
    return staging.trailing_ledger(i.tables.ledger(), i.params)


def input_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each input as read."""
    return audits.input_row_counts(Inputs(spark, tables_dir).tables)


def input_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest date or time in each dated input."""
    return audits.input_freshness(Inputs(spark, tables_dir).tables)


def input_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared versus found input columns; stops on a required mismatch."""
    report = f"{run_folder(spark, 'input_schema_check')}/report"
    return audits.input_schema_check(spark, Inputs(spark, tables_dir).tables, report)


def lien_json_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lien documents with JSON problems, written to a quarantine table."""
    i = Inputs(spark, tables_dir)
    out = f"{run_folder(spark, 'lien_json_check')}/quarantine"
    return audits.quarantine_liens(i.tables.liens(), out, i.params.rights_role)


def landings_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catch year, counts of lines that change attribution or totals."""
    i = Inputs(spark, tables_dir)
    return audits.landings_quality(i.tables.landings(), i.registry)


def registry_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels added, removed, re-owned, renamed or re-signed between snapshots."""
    return registry.registry_snapshot_diff(Inputs(spark, tables_dir).vessels)


def registry_owner_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per spell of unchanged owner per vessel."""
    return registry.registry_owner_history(Inputs(spark, tables_dir).vessels)


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected vessels, call signs and MMSIs, labelled by smallest member."""
    i = Inputs(spark, tables_dir)
    return registry.identity_clusters(i.registry, i.crosswalk)


def catch_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catch roll-up as known on each past snapshot date, stored so that a
    single date can be replaced."""
    i = Inputs(spark, tables_dir)
    out = out_dir or run_folder(spark, "catch_backfill")
    rows = history.catch_as_known(i.landings, i.vessels, i.params)
    sinks.replace_dates(rows, i.vessels.select(F.col("snapshot_date").alias("as_of")), out, "as_of")
    return sinks.read_dates(spark, out, rows.schema, "as_of")


def owner_at_catch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch per vessel, year and the owner on the day of the catch."""
    i = Inputs(spark, tables_dir)
    return history.owner_at_catch(i.tables.landings(), i.vessels)


def collateral_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels that left a debtor of the focal lender between two snapshots."""
    i = Inputs(spark, tables_dir)
    return history.collateral_departures(i.vessels, materialize(i.banks, run_folder(spark, "bank_segments")))


def landing_owner_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing line with the one registry vessel that its call sign or id finds."""
    i = Inputs(spark, tables_dir)
    return matching.recover_owners(i.landings, i.vessels, i.params)


def lender_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lender, however its name is spelled, with debtors and claims."""
    i = Inputs(spark, tables_dir)
    return matching.lender_master(staging.lien_holders(i.tables.liens(), i.params))


def deterioration_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each company's chance of a loss or negative equity in the next year. The
    model and its log loss on the judged year are stored beside each other."""
    i = Inputs(spark, tables_dir)
    out = out_dir or run_folder(spark, "deterioration_model")
    rows = materialize(credit_model.with_outcomes(credit_model.company_years(i.fin, i.catch)), run_folder(spark, "company_years"))
    model, share = credit_model.fit(rows), credit_model.base_share(rows)
    if model:
        model.save(f"{out}/model")
    scores = materialize(credit_model.score(rows, model, share), f"{out}/scores")
    materialize(credit_model.log_loss(scores, share), f"{out}/log_loss")
    return scores


def fleet_sketches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct vessels per month and trailing year, from stored day summaries."""
    out = out_dir or run_folder(spark, "fleet_sketches")
    days = sketches.day_sketches(Inputs(spark, tables_dir).tables.landings())
    days = materialize(days, run_folder(spark, "day_sketches"))
    sinks.replace_dates(days, days.select("siste_fangstdato"), out, "siste_fangstdato")
    return sketches.vessels_by_month(sinks.read_dates(spark, out, sketches.DAY_SKETCHES, "siste_fangstdato"))


# ---------------------------------------------------------------------------
# The daily build (outputs go to a fresh folder under the checkpoint root)

def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily build into a fresh folder; returns the stored manifest."""
    return pipeline.gold_build(spark, tables_dir, run_folder(spark, "gold_build"))


def gold_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A build stopped after one table, then rerun on the same date."""
    return pipeline.rerun_same_day(spark, tables_dir, run_folder(spark, "gold_rerun"))


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the three computed tables, stored by date."""
    return pipeline.run_manifest(spark, tables_dir, run_folder(spark, "run_manifest"))
