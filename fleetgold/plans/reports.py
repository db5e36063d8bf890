"""Analyses over the inputs and the intermediate tables: fleet totals, catch
by species and month, lender exposure, owner concentration, data-quality
counts and vessel-level checks.

Sums that are published rounded use exact fixed-point or decimal arithmetic
(see :mod:`fleetgold.functions.expressions`), so a result never depends on
how partitions were added up. Grouped top-k uses a ranked window that Spark
limits per task before the shuffle; conditional aggregates replace pivots so
each report is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgold.config import DEFAULT, FleetParams
from fleetgold.functions import (
    fingerprint,
    fixed_point,
    guarded_div,
    int_year,
    rnd,
    rounded_ratio,
)
from fleetgold.operators.ranking import rank_desc
from fleetgold.plans.gold import labelled_banks, with_current
from fleetgold.plans.staging import catch_lines

LANDING_COLS = ["line_id", "seddel_id", "fartoy_id", "fangstar", "radiokallesignal_seddel",
                "fartoynavn", "lengdegruppe", "redskap_hovedgruppe", "rundvekt",
                "fangstverdi", "siste_fangstdato", "art", "besetning",
                "bruttotonnasje_annen", "registered_at", "year"]


def tenths_total(col: str) -> Column:
    """Sum of a one-decimal measure, exact, as a double with one decimal."""
    return rounded_ratio(F.sum(fixed_point(F.col(col), 1)), 10, 1)


def exact_total(col: str) -> Column:
    """Unrounded sum taken in exact decimals, returned as double."""
    return F.sum(F.col(col).cast("decimal(38,9)")).cast("double")


def tonnes_from_kg(col: str = "rundvekt") -> Column:
    """Sum of kilograms as tonnes, one decimal, exact (whole grams)."""
    return rounded_ratio(F.sum(fixed_point(F.col(col), 3)), 1_000_000, 1)


def knok_from_positive_nok(col: str = "fangstverdi") -> Column:
    """Sum of positive NOK values as whole thousands, exact (whole øre)."""
    ore = F.when(F.col(col) > 0, fixed_point(F.col(col), 2)).otherwise(F.lit(0).cast("long"))
    return rounded_ratio(F.sum(ore), 100_000, 0)


def owned(catch: DataFrame) -> DataFrame:
    return catch.where(F.col("orgnr").isNotNull())


# ---------------------------------------------------------------------------
# Catch


def fleet_year_totals(catch: DataFrame) -> DataFrame:
    """Fleet-wide catch, value, vessel and owner counts per catch year over
    owned vessel-year rows (fan-out rows counted as they stand)."""
    return owned(catch).groupBy("year").agg(
        F.count_distinct("fartoy_id").alias("n_vessels"),
        F.count_distinct("orgnr").alias("n_owners"),
        tenths_total("catch_tonnes").alias("total_catch_tonnes"),
        F.sum("catch_value_knok").alias("total_value_knok"),
    )


def catch_by_species_year(landings: DataFrame, params: FleetParams = DEFAULT) -> DataFrame:
    """Landed weight, value, lines and vessels per catch year and species,
    straight from landing lines (no registry join)."""
    return catch_lines(landings, params).groupBy(
        F.col("_y").alias("year"), F.col("art").alias("species")).agg(
        tonnes_from_kg().alias("catch_tonnes"),
        knok_from_positive_nok().alias("catch_value_knok"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("fartoy_id").alias("n_vessels"),
    )


def price_per_tonne_by_gear(catch: DataFrame) -> DataFrame:
    """Ratio of summed value to summed tonnes per catch year and main gear."""
    agg = owned(catch).groupBy("year", "primary_gear").agg(
        tenths_total("catch_tonnes").alias("total_tonnes"),
        F.sum("catch_value_knok").alias("total_value_knok"))
    return agg.withColumn(
        "nok_per_tonne",
        rnd(guarded_div(F.col("total_value_knok") * F.lit(1000.0), F.col("total_tonnes")), 1))


def unmatched_landings(landings: DataFrame, reg: DataFrame,
                       params: FleetParams = DEFAULT) -> DataFrame:
    """Landing lines whose call sign finds no current registry vessel, per
    catch year. Lines are first combined per (year, call sign, vessel id), so
    the anti-join sees one row per combination, not every line."""
    pre = catch_lines(landings, params).groupBy("_y", "radiokallesignal_seddel", "fartoy_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(fixed_point(F.col("rundvekt"), 3)).alias("_grams"))
    signs = (reg.where(F.col("radio_call_sign").isNotNull())
             .select(F.col("radio_call_sign").alias("radiokallesignal_seddel")).distinct())
    unmatched = pre.join(signs, "radiokallesignal_seddel", "left_anti")
    return unmatched.groupBy(F.col("_y").alias("year")).agg(
        F.sum("_n").alias("n_lines"),
        F.sum(F.when(F.col("radiokallesignal_seddel").isNull(), F.col("_n")).otherwise(0))
        .alias("n_null_callsign"),
        rounded_ratio(F.sum("_grams"), 1_000_000, 1).alias("catch_tonnes"),
        F.count_distinct("fartoy_id").alias("n_vessel_ids"),
    )


def duplicate_landing_lines(landings: DataFrame) -> DataFrame:
    """Landing lines stored more than once, equal in every column (NULLs
    equal), one row per group with its number of copies. Fingerprints are
    shuffled instead of the other columns."""
    groups = landings.groupBy("line_id", "seddel_id", "year", fingerprint(LANDING_COLS).alias("_row")).agg(
        F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("line_id", "seddel_id", "year", "copies")


def landings_late_rows(landings: DataFrame) -> DataFrame:
    """Lines registered on or after 1 January after their catch year, per
    catch year: count, tonnes and the longest delay from catch to registration."""
    y = int_year(F.col("fangstar"))
    late = landings.withColumn("_y", y).where(F.year("registered_at") > F.col("_y"))
    return late.groupBy(F.col("_y").alias("year")).agg(
        F.count(F.lit(1)).alias("n_late_lines"),
        tonnes_from_kg().alias("late_tonnes"),
        F.max(F.datediff(F.to_date("registered_at"), F.col("siste_fangstdato")))
        .cast("int").alias("max_delay_days"),
    )


def top_vessels_by_catch(catch: DataFrame, params: FleetParams = DEFAULT, k: int = 3) -> DataFrame:
    """The ``k`` largest current-year catches per length group among owned
    rows; ties ordered by vessel id, owner and call sign, NULLs last. Spark
    keeps only the top ``k`` per group in each task before the shuffle."""
    rows = owned(catch).where((F.col("year") == params.current_year)
                              & F.col("catch_tonnes").isNotNull())
    w = Window.partitionBy("length_group").orderBy(
        F.desc("catch_tonnes"), F.asc_nulls_last("fartoy_id"), F.asc_nulls_last("orgnr"),
        F.asc_nulls_last("callsign"))
    ranked = rows.withColumn("catch_rank", F.row_number().over(w)).where(F.col("catch_rank") <= k)
    return ranked.select("length_group", F.col("catch_rank").cast("int"), "fartoy_id", "orgnr",
                         "callsign", "catch_tonnes")


def peer_band(catch: DataFrame, peers: DataFrame, params: FleetParams = DEFAULT) -> DataFrame:
    """Each owned current-year row with positive catch placed below, within
    or above its peer group's interquartile range (NULL without a group)."""
    rows = owned(catch).where((F.col("year") == params.current_year)
                              & (F.col("catch_tonnes") > 0))
    p = peers.select(F.col("length_group").alias("_lg"), F.col("gear_type").alias("_gt"),
                     "ref_n_vessels", "ref_catch_p25", "ref_catch_p75")
    j = rows.join(p, (rows["length_group"] == p["_lg"]) & (rows["primary_gear"] == p["_gt"]),
                  "left")
    band = (F.when(F.col("ref_n_vessels").isNull(), F.lit(None).cast("string"))
            .when(F.col("catch_tonnes") < F.col("ref_catch_p25"), F.lit("below_p25"))
            .when(F.col("catch_tonnes") > F.col("ref_catch_p75"), F.lit("above_p75"))
            .otherwise(F.lit("mid")))
    return j.select("fartoy_id", "orgnr", "callsign", "length_group", "primary_gear",
                    "catch_tonnes", band.alias("band"))


def lapsed_vessels(catch: DataFrame, params: FleetParams = DEFAULT) -> DataFrame:
    """Vessel ids with catch rows in the prior year and none in the current
    year, with their prior-year catch and owner count. One aggregation."""
    prior = F.col("year") == params.prior_year
    cur = F.col("year") == params.current_year
    agg = catch.where(F.col("fartoy_id").isNotNull()).groupBy("fartoy_id").agg(
        F.count_if(prior).alias("_np"), F.count_if(cur).alias("_nc"),
        rounded_ratio(F.sum(F.when(prior, fixed_point(F.col("catch_tonnes"), 1))), 10, 1)
        .alias("prior_catch_tonnes"),
        F.count_distinct(F.when(prior, F.col("orgnr"))).alias("n_owners_2023"))
    return (agg.where((F.col("_np") > 0) & (F.col("_nc") == 0))
            .select("fartoy_id", "prior_catch_tonnes", "n_owners_2023"))


def vessel_catch_by_year(catch: DataFrame, params: FleetParams = DEFAULT) -> DataFrame:
    """Per vessel id, catch tonnes of each catch year side by side (NULL for
    a year without rows) and the number of years with rows."""
    cols = []
    for y in params.catch_year_list:
        is_y = F.col("year") == y
        total = rounded_ratio(F.sum(F.when(is_y, fixed_point(F.col("catch_tonnes"), 1))), 10, 1)
        cols.append(F.when(F.count_if(is_y) > 0, total).alias(f"catch_{y}"))
    return (catch.where(F.col("fartoy_id").isNotNull()).groupBy("fartoy_id")
            .agg(*cols, F.count_distinct("year").alias("n_years")))


def owner_catch_share(catch: DataFrame) -> DataFrame:
    """Each owner's share of the year's owned catch and its rank (ties share
    a rank; an owner without catch figures ranks 1, as nothing is greater).
    The rank is computed slice by slice, never a whole year in one task."""
    per = owned(catch).groupBy("year", "orgnr").agg(
        F.sum(fixed_point(F.col("catch_tonnes"), 1)).alias("_t"))
    year_tot = per.groupBy("year").agg(F.sum("_t").alias("_yt"))
    ranked = rank_desc(per, "_t", "_rank", groups=["year"])
    j = ranked.join(F.broadcast(year_tot), "year")
    tonnes = F.col("_t").cast("double") / F.lit(10.0)
    total = F.col("_yt").cast("double") / F.lit(10.0)
    rank = F.when(F.col("_t").isNull(), F.lit(1)).otherwise(F.col("_rank"))
    return j.select("year", "orgnr", tonnes.alias("catch_tonnes"),
                    guarded_div(tonnes, total).alias("share"),
                    rank.cast("int").alias("catch_rank"))


def distinct_vessels_approx(landings: DataFrame, params: FleetParams = DEFAULT,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vessel ids and species per catch year
    (HyperLogLog++, relative standard deviation ``rsd``) with exact line counts."""
    return catch_lines(landings, params).groupBy(F.col("_y").alias("year")).agg(
        F.approx_count_distinct("fartoy_id", rsd).alias("n_vessels_approx"),
        F.approx_count_distinct("art", rsd).alias("n_species_approx"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def catch_seasonality(landings: DataFrame, params: FleetParams = DEFAULT) -> DataFrame:
    """Landed tonnes, value and notes per catch year, calendar month of the
    catch date and species."""
    rows = catch_lines(landings, params).where(F.col("siste_fangstdato").isNotNull())
    return rows.groupBy(F.col("_y").alias("year"),
                        F.month("siste_fangstdato").alias("month"),
                        F.col("art").alias("species")).agg(
        tonnes_from_kg().alias("catch_tonnes"),
        knok_from_positive_nok().alias("catch_value_knok"),
        F.count_distinct("seddel_id").alias("n_notes"),
    )


def note_totals(landings: DataFrame) -> DataFrame:
    """Landing-note lines rolled up to whole notes. A note has a handful of
    lines, so distinct counts use small sets instead of extra shuffles."""
    corr = F.coalesce((F.col("rundvekt") < 0) | (F.col("fangstverdi") < 0), F.lit(False))
    return landings.groupBy("seddel_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.size(F.collect_set("line_id")).cast("long").alias("n_distinct_lines"),
        exact_total("rundvekt").alias("rundvekt_kg"),
        exact_total("fangstverdi").alias("fangstverdi_nok"),
        F.size(F.collect_set("art")).cast("long").alias("n_species"),
        F.size(F.collect_set("fartoy_id")).cast("long").alias("n_vessel_ids"),
        F.max("fartoy_id").alias("fartoy_id"),
        F.max("year").alias("year"),
        F.bool_or(corr).alias("has_correction"),
    )


# ---------------------------------------------------------------------------
# Owners and lenders


def owner_bank_segment(reg: DataFrame, banks: DataFrame) -> DataFrame:
    """Lender segment of every vessel-owning company in the current registry."""
    owners = reg.where(F.col("orgnr").isNotNull()).select("orgnr").distinct()
    return (owners.join(labelled_banks(banks), "orgnr", "left")
            .select("orgnr", "bank_segment", "dnb_belop", "other_belop", "n_liens"))


def owner_portfolio_summary(reg: DataFrame, catch: DataFrame, banks: DataFrame,
                            params: FleetParams = DEFAULT) -> DataFrame:
    """Per owning company: registry fleet size and length, current-year
    catch and lender segment."""
    fleet = reg.where(F.col("orgnr").isNotNull()).groupBy("orgnr").agg(
        F.count_distinct("vessel_id").alias("n_vessels"),
        exact_total("length").alias("total_length"))
    cur = owned(catch).where(F.col("year") == params.current_year).groupBy("orgnr").agg(
        tenths_total("catch_tonnes").alias("catch_tonnes_2024"))
    seg = labelled_banks(banks).select("orgnr", "bank_segment")
    return (fleet.join(cur, "orgnr", "left").join(seg, "orgnr", "left")
            .select("orgnr", "n_vessels", "total_length", "catch_tonnes_2024", "bank_segment"))


def lender_exposure_summary(banks: DataFrame) -> DataFrame:
    """Companies and lien amounts per lender segment."""
    return labelled_banks(banks).groupBy("bank_segment").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.sum("dnb_belop").alias("dnb_belop"),
        F.sum("other_belop").alias("other_belop"),
        F.sum("n_liens").alias("n_liens"),
    )


def other_lender_ranking(holders: DataFrame) -> DataFrame:
    """Non-focal lenders (names compared exactly) ranked by the lien amounts
    they hold rights to, with their debtor and lien counts."""
    rows = holders.where((F.col("holder_class") == "other") & F.col("orgnr").isNotNull())
    agg = rows.groupBy("holder_name").agg(
        F.count_distinct("orgnr").alias("n_companies"),
        F.count_distinct("dokumentnummer").alias("n_liens"),
        F.sum("amount").cast("long").alias("total_amount"))
    return rank_desc(agg, "total_amount", "amount_rank", dense=True).select(
        "holder_name", "n_companies", "n_liens", "total_amount", "amount_rank")


def lender_catch_exposure(holders: DataFrame, catch: DataFrame,
                          params: FleetParams = DEFAULT) -> DataFrame:
    """Per lender holding lien rights (focal or other, name compared exactly):
    its debtor companies, how many landed catch in the current year, and
    that catch. Each debtor counts once per lender, however many liens."""
    pairs = (holders.where(F.col("orgnr").isNotNull()
                           & F.col("holder_class").isin("focal", "other"))
             .select("holder_name", "holder_class", "orgnr").distinct())
    per_owner = owned(catch).where(F.col("year") == params.current_year).groupBy("orgnr").agg(
        F.sum(fixed_point(F.col("catch_tonnes"), 1)).alias("_t"),
        F.sum("catch_value_knok").alias("_v"))
    j = pairs.join(per_owner, "orgnr", "left")
    return j.groupBy("holder_name", "holder_class").agg(
        F.count(F.lit(1)).alias("n_debtors"),
        F.count("_v").alias("n_debtors_with_catch"),
        rounded_ratio(F.sum("_t"), 10, 1).alias("catch_tonnes"),
        F.sum("_v").alias("catch_value_knok"))


def segment_by_length_group(catch: DataFrame, banks: DataFrame,
                            params: FleetParams = DEFAULT) -> DataFrame:
    """Owned current-year vessels per length group and owner lender segment."""
    rows = owned(catch).where(F.col("year") == params.current_year)
    seg = labelled_banks(banks).select("orgnr", "bank_segment")
    return rows.join(seg, "orgnr", "left").groupBy("length_group", "bank_segment").agg(
        F.count_distinct("fartoy_id").alias("n_vessels"),
        F.count_distinct("orgnr").alias("n_owners"),
        tenths_total("catch_tonnes").alias("catch_tonnes"),
    )


def focal_portfolio_vessels(reg: DataFrame, catch: DataFrame, banks: DataFrame,
                            params: FleetParams = DEFAULT) -> DataFrame:
    """Owned registry vessels whose owner has a focal lien, with current-year
    catch and the owner's lien amounts."""
    seg = labelled_banks(banks).join(banks.where(F.col("is_dnb") == 1).select("orgnr"),
                                     "orgnr", "left_semi")
    vessels = reg.where(F.col("orgnr").isNotNull()).join(seg, "orgnr")
    cur = catch.where(F.col("year") == params.current_year).select(
        "orgnr", "fartoy_id", "catch_tonnes", "catch_value_knok")
    j = with_current(vessels, cur)
    return j.select("vessel_id", "orgnr", "name", "bank_segment", "dnb_belop", "other_belop",
                    "catch_tonnes", "catch_value_knok")


def owner_year_catch_revenue(catch: DataFrame, fin: DataFrame) -> DataFrame:
    """Per owner and year: catch by its vessels next to revenue and net
    result (accounts rows of one year add up)."""
    c = owned(catch).groupBy("orgnr", "year").agg(
        F.count_distinct("fartoy_id").alias("n_vessels"),
        tenths_total("catch_tonnes").alias("catch_tonnes"),
        F.sum("catch_value_knok").alias("catch_value_knok"))
    f = fin.groupBy("orgnr", "year").agg(exact_total("revenue_knok").alias("revenue_knok"),
                                         exact_total("net_income_knok").alias("net_income_knok"))
    j = c.join(f, ["orgnr", "year"], "left")
    return j.withColumn("value_to_revenue",
                        rnd(guarded_div(F.col("catch_value_knok"), F.col("revenue_knok")), 4))


def accounts_yoy(fin: DataFrame) -> DataFrame:
    """Year-over-year revenue growth and net result per company: every row
    of a year paired with every row of the year before."""
    cur = fin.where(F.col("orgnr").isNotNull())
    prev = cur.select("orgnr", (F.col("year") + 1).alias("year"),
                      F.col("revenue_knok").alias("prior_revenue_knok"),
                      F.col("net_income_knok").alias("prior_net_income_knok"))
    j = cur.join(prev, ["orgnr", "year"])
    growth = rnd(guarded_div(F.lit(100.0) * (F.col("revenue_knok") - F.col("prior_revenue_knok")),
                             F.col("prior_revenue_knok")), 1)
    return j.select("orgnr", "year", "revenue_knok", "prior_revenue_knok",
                    growth.alias("revenue_growth_pct"), "net_income_knok",
                    "prior_net_income_knok")


def distressed_borrowers(banks: DataFrame, fin: DataFrame, events: DataFrame,
                         params: FleetParams = DEFAULT) -> DataFrame:
    """Focal-lender debtors with negative equity or a net loss in the current
    accounts year, or a recent announcement; debtors without a flag are absent."""
    debtors = banks.where(F.col("is_dnb") == 1).select("orgnr", "dnb_belop")
    flags = fin.where(F.col("year") == params.current_year).groupBy("orgnr").agg(
        F.max(F.when(F.col("equity_knok") < 0, 1).otherwise(0)).alias("negative_equity"),
        F.max(F.when(F.col("net_income_knok") < 0, 1).otherwise(0)).alias("net_loss"))
    ann = events.select("orgnr", F.col("kunngj_count_60d").cast("int").alias("has_announcement"))
    j = debtors.join(flags, "orgnr", "left").join(ann, "orgnr", "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
            for c in ("negative_equity", "net_loss", "has_announcement")]
    out = j.select("orgnr", "dnb_belop", *cols)
    out = out.withColumn("n_flags", (F.col("negative_equity") + F.col("net_loss")
                                     + F.col("has_announcement")).cast("int"))
    return out.where(F.col("n_flags") >= 1)


# ---------------------------------------------------------------------------
# Registry, radio and AIS


def duplicate_registry_callsigns(reg: DataFrame) -> DataFrame:
    """Call signs held by two or more vessels in the current registry."""
    agg = reg.where(F.col("radio_call_sign").isNotNull()).groupBy(
        F.col("radio_call_sign").alias("callsign")).agg(
        F.count_distinct("vessel_id").alias("n_vessels"),
        F.array_sort(F.collect_set("vessel_id")).alias("vessel_ids"),
        F.count_distinct("orgnr").alias("n_owners"))
    return agg.where(F.col("n_vessels") >= 2)


def multi_mmsi_callsigns(crosswalk: DataFrame) -> DataFrame:
    """Call signs linked to two or more MMSIs in the crosswalk."""
    agg = crosswalk.groupBy("callsign").agg(
        F.count_distinct("mmsino").alias("n_mmsi"),
        F.array_sort(F.collect_set("mmsino")).alias("mmsis"))
    return agg.where(F.col("n_mmsi") >= 2)


def ais_activity_share(ais: DataFrame) -> DataFrame:
    """Per AIS record: share of positions under way and observed span in days."""
    return ais.where(F.col("orgnr").isNotNull()).select(
        "orgnr", "ais_days", "n_positions",
        rnd(guarded_div(F.col("positions_underway").cast("double"), F.col("n_positions")), 4)
        .alias("underway_share"),
        F.datediff(F.to_date("ais_last_seen"), F.to_date("ais_first_seen")).cast("int")
        .alias("span_days"),
    )


def owned_vessels_without_catch(reg: DataFrame, catch: DataFrame,
                                params: FleetParams = DEFAULT) -> DataFrame:
    """Owned registry vessels with no current-year catch row under their
    current owner and own id."""
    vessels = reg.where(F.col("orgnr").isNotNull())
    cur = catch.where(F.col("year") == params.current_year).select(
        F.col("orgnr").alias("_c_orgnr"), "fartoy_id")
    cond = ((vessels["orgnr"] == cur["_c_orgnr"])
            & (vessels["vessel_id"].cast("string") == cur["fartoy_id"]))
    return vessels.join(cur, cond, "left_anti").select("vessel_id", "orgnr", "name",
                                                       "radio_call_sign")


def fanout_audit(crosswalk: DataFrame, reg: DataFrame, fin: DataFrame, ais: DataFrame,
                 live: DataFrame) -> DataFrame:
    """Counts of the duplicate keys that multiply panel and portfolio rows."""
    def n_keys(name: str, df: DataFrame, keys: list[str], what: Column) -> DataFrame:
        per = df.groupBy(*keys).agg(what.alias("_n")).where(F.col("_n") >= 2)
        return per.agg(F.count(F.lit(1)).alias("n_keys")).select(
            F.lit(name).alias("check_name"), "n_keys")

    parts = [
        n_keys("callsign_multi_mmsi", crosswalk, ["callsign"], F.count_distinct("mmsino")),
        n_keys("registry_callsign_multi_vessel",
               reg.where(F.col("radio_call_sign").isNotNull()), ["radio_call_sign"],
               F.count_distinct("vessel_id")),
        n_keys("accounts_multi_row", fin, ["orgnr", "year"], F.count(F.lit(1))),
        n_keys("ais_multi_row", ais.where(F.col("orgnr").isNotNull()), ["orgnr"],
               F.count(F.lit(1))),
        n_keys("live_multi_row", live, ["mmsi"], F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Ledger


def kunngj_count_trailing(trailing: DataFrame, params: FleetParams = DEFAULT) -> DataFrame:
    """True number of announcement events per company in the trailing files,
    each event id once, and the newest announcement time."""
    rows = trailing.where(F.col("orgnr").isNotNull()
                          & (F.col("data_source") == params.announcement_source))
    return rows.groupBy("orgnr").agg(
        F.count_distinct("event_id").alias("n_announcements"),
        F.max("valid_time").alias("last_announcement_ts"))


def ledger_daily_counts(ledger: DataFrame) -> DataFrame:
    """Rows, events, companies and rows without company per daily file and source."""
    return ledger.groupBy("file_date", "data_source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("orgnr").alias("n_companies"),
        F.count_if(F.col("orgnr").isNull()).alias("n_null_orgnr"))


def late_ledger_events(ledger: DataFrame) -> DataFrame:
    """Events that arrived in a daily file after the day they became valid."""
    vday = F.to_date("valid_time")
    return ledger.where(F.col("valid_time").isNotNull() & (vday < F.col("file_date"))).select(
        "event_id", "orgnr", "data_source", "valid_time", "file_date",
        F.datediff(F.col("file_date"), vday).cast("int").alias("lag_days"))


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL over the raw inputs, for tests.


TONNES_SQL = ("round(CAST(sum(CAST(round(rundvekt * 1000) AS BIGINT)) * 10 AS DOUBLE) / 1e6)"
              " / 10 + 0.0")
KNOK_SQL = ("round(CAST(sum(CASE WHEN fangstverdi > 0 THEN CAST(round(fangstverdi * 100)"
            " AS BIGINT) ELSE 0 END) AS DOUBLE) / 1e5) + 0.0")


def _exact_sql(col: str) -> str:
    # Through text both ways: each double enters as its shortest decimal form and
    # the exact total is rounded once to the nearest double.
    return (f"CAST(CAST(sum(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 9))) AS VARCHAR)"
            " AS DOUBLE)")


LINES_2020_2025 = """(SELECT *, TRY_CAST(fangstar AS INTEGER) AS y FROM landings
   WHERE year BETWEEN 2020 AND 2025 AND TRY_CAST(fangstar AS INTEGER) BETWEEN 2020 AND 2025)"""


CATCH_BY_SPECIES_YEAR_SQL = f"""
SELECT y AS year, art AS species, {TONNES_SQL} AS catch_tonnes, {KNOK_SQL} AS catch_value_knok,
       count(*) AS n_lines, count(DISTINCT fartoy_id) AS n_vessels
FROM {LINES_2020_2025} GROUP BY y, art"""


DUPLICATE_LANDING_LINES_SQL = """
SELECT line_id, seddel_id, year, copies FROM (
  SELECT line_id, seddel_id, year, count(*) AS copies FROM landings
  GROUP BY line_id, seddel_id, fartoy_id, fangstar, radiokallesignal_seddel, fartoynavn,
           lengdegruppe, redskap_hovedgruppe, rundvekt, fangstverdi, siste_fangstdato, art,
           besetning, bruttotonnasje_annen, registered_at, year) WHERE copies >= 2"""

LANDINGS_LATE_ROWS_SQL = f"""
SELECT y AS year, count(*) AS n_late_lines, {TONNES_SQL} AS late_tonnes,
       CAST(max(date_diff('day', siste_fangstdato, CAST(registered_at AS DATE))) AS INTEGER)
         AS max_delay_days
FROM (SELECT *, TRY_CAST(fangstar AS INTEGER) AS y FROM landings)
WHERE year(registered_at) > y GROUP BY y"""


CATCH_SEASONALITY_SQL = f"""
SELECT y AS year, CAST(month(siste_fangstdato) AS INTEGER) AS month, art AS species,
       {TONNES_SQL} AS catch_tonnes, {KNOK_SQL} AS catch_value_knok,
       count(DISTINCT seddel_id) AS n_notes
FROM {LINES_2020_2025} WHERE siste_fangstdato IS NOT NULL
GROUP BY y, month(siste_fangstdato), art"""

NOTE_TOTALS_SQL = f"""
SELECT seddel_id, count(*) AS n_lines, count(DISTINCT line_id) AS n_distinct_lines,
       {_exact_sql('rundvekt')} AS rundvekt_kg, {_exact_sql('fangstverdi')} AS fangstverdi_nok,
       count(DISTINCT art) AS n_species, count(DISTINCT fartoy_id) AS n_vessel_ids,
       max(fartoy_id) AS fartoy_id, max(year) AS year,
       bool_or(COALESCE(rundvekt < 0 OR fangstverdi < 0, false)) AS has_correction
FROM landings GROUP BY seddel_id"""


AIS_ACTIVITY_SHARE_SQL = """
SELECT orgnr, ais_days, n_positions,
       round(CASE WHEN n_positions > 0 THEN CAST(positions_underway AS DOUBLE) / n_positions END,
             4) + 0.0 AS underway_share,
       CAST(date_diff('day', CAST(ais_first_seen AS DATE), CAST(ais_last_seen AS DATE))
            AS INTEGER) AS span_days
FROM ais_stats WHERE orgnr IS NOT NULL"""


KUNNGJ_COUNT_TRAILING_SQL = """
WITH days AS (SELECT DISTINCT file_date FROM ledger ORDER BY file_date DESC LIMIT 60)
SELECT orgnr, count(DISTINCT event_id) AS n_announcements,
       max(valid_time) AS last_announcement_ts
FROM ledger WHERE file_date IN (SELECT file_date FROM days) AND orgnr IS NOT NULL
  AND data_source = 'kunngjoring'
GROUP BY orgnr"""

LEDGER_DAILY_COUNTS_SQL = """
SELECT file_date, data_source, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(DISTINCT orgnr) AS n_companies,
       count(*) FILTER (WHERE orgnr IS NULL) AS n_null_orgnr
FROM ledger GROUP BY file_date, data_source"""

LATE_LEDGER_EVENTS_SQL = """
SELECT event_id, orgnr, data_source, valid_time, file_date,
       CAST(date_diff('day', CAST(valid_time AS DATE), file_date) AS INTEGER) AS lag_days
FROM ledger WHERE valid_time IS NOT NULL AND CAST(valid_time AS DATE) < file_date"""
