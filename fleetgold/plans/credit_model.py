"""Which companies will show a loss or negative equity next year.

A logistic regression learns from the accounts and catch of past years. It is
judged by the log loss on a later year than any it has seen, next to always
stating the share of stressed companies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgold.schemas import FIN_COLS

#: Predicted chances stay this far from 0 and 1.
MARGIN = 1e-6


@dataclass(frozen=True)
class CreditYears:
    """Outcome years to learn from, and the years whose accounts are scored."""

    learned: tuple[int, int] = (2021, 2023)
    scored: tuple[int, int] = (2023, 2024)
    judged: int = 2023


DEFAULT_YEARS = CreditYears()


def _size(amount: Column) -> Column:
    """Amounts of any sign on a logarithmic scale; unknown ones count as 0."""
    return F.coalesce(F.signum(amount) * F.log1p(F.abs(amount)), F.lit(0.0))


def company_years(fin: DataFrame, catch: DataFrame) -> DataFrame:
    """One row per company and year with accounts: features, and ``stressed``
    (any of the year's rows shows a loss or negative equity)."""
    flag = F.coalesce((F.col("equity_knok") < 0) | (F.col("net_income_knok") < 0), F.col("equity_knok") < 0, F.col("net_income_knok") < 0, F.lit(False))
    accounts = (fin.where("orgnr is not null").groupBy("orgnr", "year")
                .agg(*[F.min(c).alias(c) for c in FIN_COLS], F.max(flag.cast("int")).alias("stressed")))
    landed = (catch.where("orgnr is not null").groupBy("orgnr", "year")
              .agg(F.sum("catch_tonnes").alias("tonnes"), F.sum("catch_value_knok").alias("landed_knok")))
    before = accounts.select("orgnr", (F.col("year") + 1).alias("year"), F.col("stressed").alias("stressed_before"),
                             F.col("net_income_knok").alias("income_before"))
    landed_before = landed.select("orgnr", (F.col("year") + 1).alias("year"), F.col("landed_knok").alias("landed_before"))
    rows = (accounts.join(landed, ["orgnr", "year"], "left").join(before, ["orgnr", "year"], "left")
            .join(landed_before, ["orgnr", "year"], "left"))
    ratio = lambda a, b: F.coalesce(F.greatest(F.least(F.when(F.col(b) > 0, F.col(a) / F.col(b)), F.lit(3.0)), F.lit(-3.0)), F.lit(0.0))
    features = {
        **{f"f_{c}": _size(F.col(c)) for c in [*FIN_COLS, "tonnes", "landed_knok", "income_before", "landed_before"]},
        "f_equity_share": ratio("equity_knok", "total_assets_knok"), "f_margin": ratio("net_income_knok", "revenue_knok"),
        "f_operating_margin": ratio("ebitda_knok", "revenue_knok"), "f_stressed": F.col("stressed").cast("double"),
        "f_stressed_before": F.coalesce(F.col("stressed_before").cast("double"), F.lit(0.0)),
        "f_new": F.col("stressed_before").isNull().cast("double"), "f_catch": F.col("tonnes").isNotNull().cast("double")}
    return rows.select("orgnr", "year", "stressed", *[v.alias(k) for k, v in features.items()])


def with_outcomes(rows: DataFrame) -> DataFrame:
    """``company_years`` with ``stressed_next``, the next year's flag, where there is one."""
    outcome = rows.select("orgnr", (F.col("year") - 1).alias("year"), F.col("stressed").alias("stressed_next"))
    return rows.join(outcome, ["orgnr", "year"], "left")


def fit(rows: DataFrame, years: CreditYears = DEFAULT_YEARS) -> PipelineModel | None:
    """The model learned from outcomes of the learned years; ``None`` if these
    lack stressed or sound companies."""
    low, high = years.learned
    known = rows.where(F.col("stressed_next").isNotNull() & (F.col("year") + 1).between(low, high))
    if known.select("stressed_next").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=[c for c in rows.columns if c.startswith("f_")], outputCol="features"),
        LogisticRegression(labelCol="stressed_next", regParam=0.02, maxIter=50)]).fit(known)


def base_share(rows: DataFrame, years: CreditYears = DEFAULT_YEARS) -> float:
    """Share of stressed outcomes learned from, drawn to a half if there are few."""
    low, high = years.learned
    n, stressed = (rows.where((F.col("year") + 1).between(low, high)).agg(F.count("stressed_next"), F.sum("stressed_next")).first())
    return ((stressed or 0) + 1) / (n + 2)


def score(rows: DataFrame, model: PipelineModel | None, share: float, years: CreditYears = DEFAULT_YEARS) -> DataFrame:
    """``(orgnr, year, p_stress, stressed_next)`` of the scored years. Without a
    model every company gets ``share``. Outcomes count up to the last scored year."""
    low, high = years.scored
    wanted = rows.where(F.col("year").between(low, high)).withColumn(
        "stressed_next", F.when(F.col("year") < high, F.col("stressed_next")))
    if model is None:
        scored = wanted.withColumn("p", F.lit(share))
    else:
        # The fitted line as a plain expression, which Spark compiles with the rest of the plan.
        assembler, regression = model.stages
        terms = [F.col(c) * float(w) for c, w in zip(assembler.getInputCols(), regression.coefficients, strict=True)]
        scored = wanted.withColumn("p", 1 / (1 + F.exp(-sum(terms, F.lit(float(regression.intercept))))))
    return scored.select("orgnr", "year", F.greatest(F.least("p", F.lit(1 - MARGIN)), F.lit(MARGIN)).alias("p_stress"), "stressed_next")


def log_loss(scores: DataFrame, share: float, years: CreditYears = DEFAULT_YEARS) -> DataFrame:
    """One row: judged companies, their mean log loss, and that of always stating ``share``."""
    loss = lambda p: F.avg(-F.log(F.when(F.col("stressed_next") == 1, p).otherwise(1 - p)))
    return (scores.where((F.col("year") == years.judged) & F.col("stressed_next").isNotNull())
            .agg(F.count(F.lit(1)).alias("companies"), loss(F.col("p_stress")).alias("log_loss"), loss(F.lit(share)).alias("base_log_loss")))
