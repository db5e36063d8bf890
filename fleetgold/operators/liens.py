"""Lien documents: parse the JSON once with a narrow schema, then unnest roles.

Only three paths of a lien document are read: the first claim amount
``krav.belop[0].belop``, and per entry of ``roller`` its role type and the role
holder's name and company number. Amounts may be JSON numbers or numeric text;
both are read as text and rounded half away from zero to a whole number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgold.config import FleetParams

_S = T.StringType()
ROLE = T.StructType([
    T.StructField("rollegruppetype", _S),
    T.StructField("rolleinnehaver", T.StructType([
        T.StructField("navn", _S),
        T.StructField("organisasjonsnummer", _S),
    ])),
])
LIEN_DOC = T.StructType([
    T.StructField("krav", T.StructType([
        T.StructField("belop", T.ArrayType(T.StructType([T.StructField("belop", _S)]))),
    ])),
    T.StructField("roller", T.ArrayType(_S)),
])


def malformed_json(text: Column) -> Column:
    """True when the text is present but is not a JSON document."""
    # In brackets, text after the document makes a second element or no array;
    # the strict parser refuses single quotes.
    listed = F.concat(F.lit("["), text, F.lit("]"))
    valid = F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1)
    return text.isNotNull() & ~F.coalesce(valid, F.lit(False))


def fail_on_malformed(liens: DataFrame) -> DataFrame:
    """Stop the job on the first lien whose JSON cannot be parsed.

    The check is a filter, so column pruning can never drop it; a malformed
    document would otherwise lose its liens silently.
    """
    bad = malformed_json(F.col("full_json"))
    msg = F.concat(F.lit("malformed lien JSON in document "),
                   F.coalesce(F.col("dokumentnummer"), F.lit("?")))
    return liens.where(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))


def amount_from_text(text: Column) -> Column:
    """Numeric text (or a JSON number's text) as a whole ``bigint``, rounded
    half away from zero; NULL when absent or not a number."""
    return F.round(text.try_cast(T.DecimalType(38, 18)), 0).try_cast("long")


def parse_liens(liens: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed document) and ``amount`` (first claim)."""
    doc = F.from_json(F.col("full_json"), LIEN_DOC)
    parsed = liens.withColumn("doc", doc)
    first = F.get(F.col("doc.krav.belop"), 0)
    return parsed.withColumn("amount", amount_from_text(first["belop"]))


def holder_rows(parsed: DataFrame, params: FleetParams) -> DataFrame:
    """One row per rights-holder role of each lien (liens without one vanish).

    Columns: every column of ``parsed`` except ``doc`` and ``full_json``, then
    ``holder_name``, ``holder_id``.
    """
    keep = [c for c in parsed.columns if c not in ("doc", "full_json")]
    # Each entry is parsed by itself: one that is not an object costs no other.
    roles = parsed.select(*keep, F.explode(F.col("doc.roller")).alias("entry")) \
        .select(*keep, F.from_json("entry", ROLE).alias("role"))
    rights = roles.where(F.col("role.rollegruppetype") == params.rights_role)
    return rights.select(
        *keep,
        F.col("role.rolleinnehaver.navn").alias("holder_name"),
        F.col("role.rolleinnehaver.organisasjonsnummer").alias("holder_id"),
    )


def is_focal(params: FleetParams) -> Column:
    """Focal lender: listed id, or the name contains the pattern in any case.
    NULL (not false) when neither field decides, as in SQL."""
    by_id = F.col("holder_id").isin(list(params.focal_ids))
    by_name = F.lower(F.col("holder_name")).contains(params.focal_name_pattern.lower())
    return by_id | by_name


def is_other(params: FleetParams) -> Column:
    """Other holder: id and name present, id not listed, name not matching."""
    not_by_id = ~F.col("holder_id").isin(list(params.focal_ids))
    not_by_name = ~F.lower(F.col("holder_name")).contains(params.focal_name_pattern.lower())
    return (not_by_id & not_by_name & F.col("holder_id").isNotNull()
            & F.col("holder_name").isNotNull())
