"""The model of companies in trouble: what it learns from, how well, and how it is stored."""

from pyspark.ml import PipelineModel

from fleetgold import jobs
from fleetgold.plans import credit_model as cm
from fleetgold.schemas import FIN_COLS
from helpers import rows_of


def accounts(spark, rows):
    """Rows of company, year, net income and equity; the other figures are empty."""
    schema = "orgnr string, year int, " + ", ".join(f"{c} double" for c in FIN_COLS)
    return spark.createDataFrame([(o, y, *({"net_income_knok": n, "equity_knok": e}.get(c) for c in FIN_COLS)) for o, y, n, e in rows], schema)


def catch(spark, rows=()):
    return spark.createDataFrame(list(rows), "orgnr string, year int, catch_tonnes double, catch_value_knok double")


def test_a_loss_or_negative_equity_is_stress(spark):
    fin = accounts(spark, [("A", 2022, 5.0, None), ("A", 2023, -1.0, 4.0), ("A", 2023, 1.0, 4.0), ("A", 2024, None, None),
                           ("B", 2022, None, -2.0), ("B", 2024, 0.0, 0.0), (None, 2023, -1.0, -1.0)])
    rows = cm.with_outcomes(cm.company_years(fin, catch(spark, [("A", 2022, 3.0, 9.0), (None, 2022, 1.0, 1.0)])))
    assert rows_of(rows.select("orgnr", "year", "stressed", "stressed_next")) == [
        ("A", 2022, 0, 1), ("A", 2023, 1, 0), ("A", 2024, 0, None), ("B", 2022, 1, None), ("B", 2024, 0, None)]
    # All outcomes of the learned years are alike, so every company has their share.
    assert cm.fit(rows) is None
    assert cm.base_share(rows) == 2 / 3
    assert rows_of(cm.score(rows, None, 0.5)) == [("A", 2023, 0.5, 0), ("A", 2024, 0.5, None), ("B", 2024, 0.5, None)]


def test_no_accounts(spark):
    rows = cm.with_outcomes(cm.company_years(accounts(spark, []), catch(spark)))
    assert cm.fit(rows) is None and cm.score(rows, None, cm.base_share(rows)).count() == 0


def test_chances_fit_a_year_not_learned_from(spark, data_dir, scratch):
    out = str(scratch / "model")
    root = str(data_dir / "sf0.1")
    scores = jobs.deterioration_model(spark, root, out)
    assert scores.where("p_stress <= 0 or p_stress >= 1 or p_stress is null").count() == 0
    assert scores.count() == scores.select("orgnr", "year").distinct().count()
    report = spark.read.parquet(f"{out}/log_loss").first()
    assert report.companies >= 500 and report.log_loss <= 1.02 * report.base_log_loss
    # The stored model gives the same chances.
    i = jobs.Inputs(spark, root)
    rows = cm.with_outcomes(cm.company_years(i.fin, i.catch))
    again = cm.score(rows, PipelineModel.load(f"{out}/model"), cm.base_share(rows))
    assert again.join(scores.withColumnRenamed("p_stress", "p"), ["orgnr", "year"]).where("abs(p - p_stress) > 1e-9").count() == 0


def test_trouble_that_lasts_is_learned(spark):
    """Companies made up for the test: those in trouble stay in it."""
    rows = [(f"{k}{i}", y, -5.0 if k == "bad" else 5.0, 10.0) for k in ("bad", "good") for i in range(40) for y in range(2020, 2025)]
    table = cm.with_outcomes(cm.company_years(accounts(spark, rows), catch(spark)))
    scored = cm.score(table, cm.fit(table), 0.5).collect()
    assert min(r.p_stress for r in scored if r.orgnr.startswith("bad")) > 0.8 > 0.2 > max(r.p_stress for r in scored if r.orgnr.startswith("good"))
