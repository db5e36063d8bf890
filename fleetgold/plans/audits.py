"""Input checks run before and beside the daily build: row counts, freshness,
schema conformance, lien JSON quarantine and landing-line quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgold.operators.liens import LIEN_DOC, amount_from_text, malformed_json
from fleetgold.plans.reports import LANDING_COLS
from fleetgold.schemas import INPUT_NAMES, INPUT_SCHEMAS, REQUIRED_COLUMNS
from fleetgold.sources.tables import InputTables
from fleetgold.functions import fingerprint, int_year


class SchemaMismatch(RuntimeError):
    """A column that a downstream job reads is missing or has another type."""


def input_row_counts(tables: InputTables) -> DataFrame:
    """Rows of each of the eight inputs as read, over the whole table."""
    parts = [tables.read(n).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in INPUT_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FRESHNESS = [("vessels", "snapshot_date"), ("landings", "registered_at"),
             ("ais_stats", "ais_last_seen"), ("live_positions", "captured_at"),
             ("ledger", "file_date")]


def input_freshness(tables: InputTables) -> DataFrame:
    """Newest date or time in each dated input, as a timestamp (dates at
    midnight); NULL when the table has none."""
    parts = [tables.read(n).agg(F.max(F.col(c)).cast(T.TimestampNTZType()).alias("newest"))
             .select(F.lit(n).alias("table_name"), "newest") for n, c in FRESHNESS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_report_rows(tables: InputTables) -> list[tuple]:
    """Declared versus found column types of every input.

    Reads only file footers: the schema, not the data."""
    rows = []
    for name in INPUT_NAMES:
        declared = {f.name: f.dataType.simpleString() for f in INPUT_SCHEMAS[name].fields}
        found = {f.name: f.dataType.simpleString()
                 for f in tables.read_as_found(name).schema.fields}
        for col, exp in declared.items():
            got = found.get(col)
            rows.append((name, col, exp, got, got is not None and got == exp))
        for col, got in found.items():
            if col not in declared:
                rows.append((name, col, None, got, False))
    return rows


SCHEMA_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()), T.StructField("found_type", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


def input_schema_check(spark: SparkSession, tables: InputTables,
                       report_path: str | None = None) -> DataFrame:
    """Compare each input with its declared columns and types.

    Writes the report to ``report_path`` when given, then raises
    :class:`SchemaMismatch` if a column a downstream job reads is absent or
    mistyped; otherwise returns the report."""
    rows = schema_report_rows(tables)
    report = spark.createDataFrame(rows, SCHEMA_REPORT)
    if report_path:
        report.write.mode("errorifexists").parquet(report_path)
    bad = [(t, c, e, g) for t, c, e, g, ok in rows
           if e is not None and not ok and c in REQUIRED_COLUMNS.get(t, ())]
    if bad:
        raise SchemaMismatch("required input columns missing or mistyped: " + "; ".join(
            f"{t}.{c} expected {e}, found {g}" for t, c, e, g in bad))
    return report


# ---------------------------------------------------------------------------
# Lien JSON quarantine

def lien_json_check(liens: DataFrame, rights_role: str = "rollegruppe.rett") -> DataFrame:
    """One row per lien row and problem found in its JSON; clean rows are absent.

    ``malformed`` excludes every other check. ``no_rights_holder`` applies
    to a ``roller`` list without a rights-holder entry; a document without
    such a list is reported as ``no_roles``.
    """
    text = F.col("full_json")
    doc = F.from_json(text, LIEN_DOC)
    roles_text = F.get_json_object(text, "$.roller")
    is_list = F.coalesce(F.substring(F.ltrim(roles_text), 1, 1) == "[", F.lit(False))
    roles = doc["roller"]
    has_rights = F.exists(roles, lambda r: F.coalesce(
        F.get_json_object(r, "$.rollegruppetype") == rights_role, F.lit(False)))
    raw_amount = F.get(doc["krav"]["belop"], 0)["belop"]
    bad = malformed_json(text)
    ok_doc = text.isNotNull() & ~bad

    def flag(name: str, cond: Column) -> Column:
        return F.when(cond, F.lit(name))

    problems = F.array(
        flag("null_json", text.isNull()),
        flag("malformed", bad),
        flag("no_roles", ok_doc & ~is_list),
        flag("no_rights_holder", ok_doc & is_list & ~F.coalesce(has_rights, F.lit(False))),
        flag("no_amount", ok_doc & raw_amount.isNull()),
        flag("bad_amount", ok_doc & raw_amount.isNotNull() & amount_from_text(raw_amount).isNull()),
    )
    found = liens.select("orgnr", "dokumentnummer",
                         F.filter(problems, lambda p: p.isNotNull()).alias("_p"))
    return found.select("orgnr", "dokumentnummer", F.explode("_p").alias("problem"))


def quarantine_liens(liens: DataFrame, out_path: str,
                     rights_role: str = "rollegruppe.rett") -> DataFrame:
    """Write the problem rows of :func:`lien_json_check` to ``out_path`` (a
    new folder) and return the stored table."""
    lien_json_check(liens, rights_role).write.mode("errorifexists").parquet(out_path)
    return liens.sparkSession.read.parquet(out_path)


# ---------------------------------------------------------------------------
# Landing-line quality

def landings_quality(landings: DataFrame, reg: DataFrame) -> DataFrame:
    """Per integer catch year, counts of lines with problems that change owner
    attribution or catch totals.

    Lines are first grouped by fingerprint (one shuffle, without the columns
    that no count reads); repeated copies come
    out of that grouping, and every other count is weighted by copies. Those
    counts are combined per (year, call sign) before the two small lookups of
    registry call signs, exact and normalised (trimmed, lower case).
    """
    full = (landings.withColumn("_y", int_year(F.col("fangstar"))).where(F.col("_y").isNotNull())
            .groupBy("_y", "radiokallesignal_seddel", "rundvekt", "fartoy_id", fingerprint(LANDING_COLS).alias("_row"))
            .agg(F.count(F.lit(1)).alias("_copies")))
    w = F.col("_copies")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, w).otherwise(0))

    cs = "radiokallesignal_seddel"
    per_sign = full.groupBy("_y", cs).agg(
        F.sum(w).alias("n_lines"),
        weighted(F.col("rundvekt").isNull()).alias("n_null_weight"),
        weighted(F.col("rundvekt") < 0).alias("n_negative_weight"),
        weighted(F.col(cs).isNull()).alias("n_null_callsign"),
        weighted(F.col("fartoy_id").isNull()).alias("n_null_vessel_id"),
        F.sum(w - 1).alias("n_repeated"),
    )
    signs = reg.where(F.col("radio_call_sign").isNotNull()).select("radio_call_sign")
    exact = signs.select(F.col("radio_call_sign").alias(cs)).distinct() \
        .withColumn("_exact", F.lit(True))
    loose = signs.select(F.lower(F.trim("radio_call_sign")).alias("_norm")).distinct() \
        .withColumn("_loose", F.lit(True))
    j = (per_sign.join(exact, cs, "left")
         .withColumn("_norm", F.lower(F.trim(F.col(cs))))
         .join(loose, "_norm", "left"))
    mismatch = F.col(cs).isNotNull() & F.col("_exact").isNull() & F.col("_loose").isNotNull()
    return j.groupBy(F.col("_y").alias("year")).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_null_weight").alias("n_null_weight"),
        F.sum("n_negative_weight").alias("n_negative_weight"),
        F.sum("n_null_callsign").alias("n_null_callsign"),
        F.sum(F.when(mismatch, F.col("n_lines")).otherwise(0)).alias("n_case_mismatch"),
        F.sum("n_null_vessel_id").alias("n_null_vessel_id"),
        F.sum("n_repeated").alias("n_repeated"),
    )


LANDINGS_QUALITY_SQL = """
WITH reg AS (SELECT * FROM vessels WHERE snapshot_date = (SELECT max(snapshot_date) FROM vessels)),
signs AS (SELECT DISTINCT radio_call_sign FROM reg WHERE radio_call_sign IS NOT NULL),
l AS (SELECT *, TRY_CAST(fangstar AS INTEGER) AS y FROM landings),
distinct_rows AS (SELECT y, count(*) AS n FROM (SELECT DISTINCT * FROM l) GROUP BY y)
SELECT l.y AS year, count(*) AS n_lines,
       count(*) FILTER (WHERE rundvekt IS NULL) AS n_null_weight,
       count(*) FILTER (WHERE rundvekt < 0) AS n_negative_weight,
       count(*) FILTER (WHERE radiokallesignal_seddel IS NULL) AS n_null_callsign,
       count(*) FILTER (WHERE radiokallesignal_seddel IS NOT NULL
         AND radiokallesignal_seddel NOT IN (SELECT radio_call_sign FROM signs)
         AND lower(trim(radiokallesignal_seddel)) IN
             (SELECT lower(trim(radio_call_sign)) FROM signs)) AS n_case_mismatch,
       count(*) FILTER (WHERE fartoy_id IS NULL) AS n_null_vessel_id,
       count(*) - max(d.n) AS n_repeated
FROM l JOIN distinct_rows d ON l.y = d.y
WHERE l.y IS NOT NULL GROUP BY l.y"""

INPUT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows FROM {n}" for n in INPUT_NAMES)

INPUT_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(max({c}) AS TIMESTAMP) AS newest FROM {n}"
    for n, c in FRESHNESS)

LIEN_JSON_CHECK_SQL = """
SELECT orgnr, dokumentnummer, problem FROM (
  SELECT orgnr, dokumentnummer, unnest([
    CASE WHEN full_json IS NULL THEN 'null_json' END,
    CASE WHEN full_json IS NOT NULL AND NOT json_valid(full_json) THEN 'malformed' END,
    CASE WHEN json_valid(full_json)
          AND COALESCE(json_type(full_json, '$.roller') <> 'ARRAY', true) THEN 'no_roles' END,
    CASE WHEN json_valid(full_json) AND json_type(full_json, '$.roller') = 'ARRAY'
          AND NOT COALESCE(list_contains(
                json_extract_string(full_json, '$.roller[*].rollegruppetype'),
                'rollegruppe.rett'), false) THEN 'no_rights_holder' END,
    CASE WHEN json_valid(full_json)
          AND json_extract_string(full_json, '$.krav.belop[0].belop') IS NULL
         THEN 'no_amount' END,
    CASE WHEN json_valid(full_json)
          AND json_extract_string(full_json, '$.krav.belop[0].belop') IS NOT NULL
          AND TRY_CAST(json_extract_string(full_json, '$.krav.belop[0].belop')
                       AS DECIMAL(38, 6)) IS NULL THEN 'bad_amount' END
  ]) AS problem FROM liens) WHERE problem IS NOT NULL"""
