"""Lien documents that are slightly wrong. All documents are made up for the tests."""

from pyspark.sql import functions as F

from fleetgold.operators.liens import amount_from_text, malformed_json


def test_what_counts_as_a_document(spark):
    texts = {'{"a": 1}': False, '{"a": 1} more': True, "{'a': 1}": True, '{"a": 1}, {"b": 2}': True, "": True,
             '{"a": [1, 2]': True, None: False, '{"a": "é"}': False}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", malformed_json(F.col("t")).alias("bad")).collect()
    assert {r.t: r.bad for r in got} == texts


def test_amounts_round_once(spark):
    amounts = {"12.4999999": 12, "12.5": 13, "-12.5": -13, "1e3": 1000, "x": None, None: None}
    got = spark.createDataFrame([(t,) for t in amounts], "t string").select("t", amount_from_text(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in got} == amounts
