"""Finding who is meant: the vessel behind a landing line, the lender behind a
name. Both match distinct keys first and join the answer back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgold.config import DEFAULT, FleetParams
from fleetgold.operators.ranking import join_null_safe
from fleetgold.plans.staging import SIGN, catch_lines, registry


def _filled(text: Column) -> Column:
    """The text, or NULL if it is blank."""
    return F.when(F.regexp_replace(text, r"\s", "") != "", text)


def _folded(sign: Column) -> Column:
    return F.lower(F.trim(sign))


def recover_owners(landings: DataFrame, vessels: DataFrame, params: FleetParams = DEFAULT) -> DataFrame:
    """One row per landing line of the catch years with at most one registry vessel.

    Candidates come from the first rule that finds any: the exact call sign
    (``callsign``), the call sign without outer blanks and case (``folded``),
    the vessel id (``vessel_id``). Of several candidates the one with the line's
    vessel id is taken, or none (``ambiguous``).
    """
    lines = catch_lines(landings, params).select("line_id", F.col("_y").alias("year"), SIGN, "fartoy_id")
    keys = lines.select(SIGN, "fartoy_id").distinct()
    reg = registry(vessels).select("vessel_id", "orgnr", _filled(F.col("radio_call_sign")).alias("_sign")).distinct()

    def by_sign(name: str, sign: Column) -> DataFrame:
        """Per call sign: the number of vessels, and the vessel if it is one."""
        return (reg.where("_sign is not null").groupBy(sign.alias(f"_{name}_sign"))
                .agg(F.count_distinct("vessel_id").alias(f"_{name}_n"), F.max(F.struct("vessel_id", "orgnr")).alias(f"_{name}")))

    own = reg.select(F.col("vessel_id").cast("string").alias("fartoy_id"), F.struct("vessel_id", "orgnr").alias("_own"),
                     F.col("_sign").alias("_own_sign"))
    sign = _filled(F.col(SIGN))
    found = (keys.withColumn("_exact_sign", sign).withColumn("_folded_sign", _folded(sign))
             .join(by_sign("exact", F.col("_sign")), "_exact_sign", "left")
             .join(by_sign("folded", _folded(F.col("_sign"))), "_folded_sign", "left")
             .join(own, "fartoy_id", "left"))

    def pick(rule: str, name: str, own_fits: Column) -> Column:
        """Rule and vessel where ``name`` has candidates."""
        taken = F.when(F.col(f"_{name}_n") == 1, F.col(f"_{name}")).when(own_fits, F.col("_own"))
        return F.when(F.col(f"_{name}_n").isNotNull(), F.struct(
            F.when(taken.isNotNull(), rule).otherwise("ambiguous").alias("matched_by"), taken.alias("vessel")))

    best = F.coalesce(
        pick("callsign", "exact", F.col("_own_sign") == F.col("_exact_sign")),
        pick("folded", "folded", _folded(F.col("_own_sign")) == F.col("_folded_sign")),
        F.when(F.col("_own").isNotNull(), F.struct(F.lit("vessel_id").alias("matched_by"), F.col("_own").alias("vessel"))))
    matched = found.select(SIGN, "fartoy_id", best.alias("_match"))
    return join_null_safe(lines, matched, [SIGN, "fartoy_id"], "left").select(
        "line_id", "year", "_match.vessel.vessel_id", "_match.vessel.orgnr",
        F.coalesce("_match.matched_by", F.lit("none")).alias("matched_by"))


def lender_master(holders: DataFrame) -> DataFrame:
    """One row per lender among the rights ``holders`` of all liens.

    A lender is known by its id. A row without id borrows the id that occurs
    with its name, if that is the only one; else the name itself is the lender.
    Names are alike without regard to case and the length of white space.
    """
    name, given = _filled(F.col("holder_name")), _filled(F.col("holder_id"))
    rows = (holders.select("orgnr", "dokumentnummer", "amount", name.alias("name"), given.alias("id"))
            .where("name is not null or id is not null")
            .withColumn("alike", F.lower(F.trim(F.regexp_replace("name", r"\s+", " ")))))
    only = (rows.where("alike is not null and id is not null").groupBy("alike")
            .agg(F.min("id").alias("borrowed"), F.max("id").alias("_last")).where("borrowed = _last").select("alike", "borrowed"))
    lender = F.coalesce("id", "borrowed")
    keyed = rows.join(only, "alike", "left").withColumn("lender_id", lender) \
        .withColumn("alike", F.when(lender.isNull(), F.col("alike"))).drop("id", "borrowed")
    keys = ["lender_id", "alike"]
    spelled = (keyed.where("name is not null").groupBy(*keys, "name").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("n"), "name")).alias("best"), F.count(F.lit(1)).alias("n_spellings")))
    totals = keyed.groupBy(*keys).agg(
        F.count_distinct("orgnr").alias("n_companies"), F.count_distinct("dokumentnummer").alias("n_liens"), F.sum("amount").alias("total_amount"))
    return join_null_safe(totals, spelled, keys, "left").select(
        "lender_id", F.col("best.name").alias("lender_name"), F.coalesce("n_spellings", F.lit(0)).alias("n_spellings"),
        "n_companies", "n_liens", "total_amount")


# The same matches in DuckDB SQL, for tests: every candidate of every line, then the choice.
LANDING_OWNER_RECOVERY_SQL = """
WITH reg AS (SELECT DISTINCT vessel_id, orgnr, radio_call_sign AS sign FROM vessels
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM vessels)),
lines AS (SELECT row_number() OVER () AS n, line_id, CAST(fangstar AS INTEGER) AS year,
                 radiokallesignal_seddel AS sign, fartoy_id
          FROM landings WHERE TRY_CAST(fangstar AS INTEGER) BETWEEN 2020 AND 2025),
found AS (
  SELECT n, 1 AS rule, vessel_id, orgnr FROM lines JOIN reg USING (sign) WHERE trim(sign) <> ''
  UNION ALL SELECT n, 2, vessel_id, orgnr FROM lines l JOIN reg r ON lower(trim(l.sign)) = lower(trim(r.sign))
            WHERE trim(l.sign) <> ''
  UNION ALL SELECT n, 3, vessel_id, orgnr FROM lines JOIN reg ON CAST(vessel_id AS VARCHAR) = fartoy_id),
first AS (SELECT f.* FROM found f JOIN (SELECT n, min(rule) AS rule FROM found GROUP BY n) USING (n, rule)),
taken AS (
  SELECT l.n, any_value(rule) AS rule, count(DISTINCT vessel_id) AS vessels,
         any_value(struct_pack(v := vessel_id, o := orgnr)) AS only_one,
         any_value(struct_pack(v := vessel_id, o := orgnr)) FILTER (CAST(vessel_id AS VARCHAR) = fartoy_id) AS own
  FROM lines l JOIN first USING (n) GROUP BY l.n),
chosen AS (SELECT n, rule, CASE WHEN vessels = 1 THEN only_one ELSE own END AS pick FROM taken)
SELECT line_id, year, pick.v AS vessel_id, pick.o AS orgnr,
       CASE WHEN rule IS NULL THEN 'none' WHEN pick IS NULL THEN 'ambiguous'
            ELSE ['callsign', 'folded', 'vessel_id'][rule] END AS matched_by
FROM lines LEFT JOIN chosen USING (n)"""
