"""Rule formulas: shapes shared by formulas of one form, and their evaluation in Spark."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from millrace.operators.rules import evaluate_shapes, is_formula, with_shape

FORMULAS = [
    "a", "not a", "a and b", "a or b and c", "not a and b", "not (a or b)", "(a or b) and not c",
    "not not a", "True and not False", "a and (b or (c and not a))", "a or b or c and not b",
]


def _python(formula: str, env: dict) -> bool:
    words = {"and": "and", "or": "or", "not": "not", "True": "True", "False": "False", "(": "(", ")": ")"}
    text = formula.replace("(", " ( ").replace(")", " ) ")
    expr = " ".join(words.get(t, str(env.get(t, False))) for t in text.split())
    return eval(expr, {"__builtins__": {}}, {})


def _evaluated(spark, rows: list[tuple[str | None, dict]]) -> list[bool]:
    df = with_shape(spark.createDataFrame([(i, f, m) for i, (f, m) in enumerate(rows)],
                                          "i int, truth_value string, m map<string,boolean>"))
    by_place = F.map_from_entries(F.transform("operands", lambda o: F.struct(
        F.array_position("operands", o), F.try_element_at("m", o))))
    shapes = [r[0] for r in df.select("shape").where("shape IS NOT NULL").distinct().collect()]
    df = df.withColumn("places", by_place)
    return [r.v for r in df.select("i", evaluate_shapes(F.col("shape"), "places", shapes).alias("v"))
            .orderBy("i").collect()]


def test_malformed_formulas_are_rejected_and_false(spark):
    bad = ["", "a and", "(a or b", "a b", "and a", "a or )", "a ; b", "a not b", "()", "a or or b"]
    env = {"a": True, "b": True}
    assert _evaluated(spark, [(f, env) for f in bad] + [(None, env)]) == [False] * (len(bad) + 1)
    assert is_formula("#1 or #2 and not #3") and not is_formula("#1 #2") and not is_formula("")


def test_evaluation_matches_python(spark):
    rows = [(f, dict(zip("abc", bits))) for f in FORMULAS for bits in itertools.product([True, False], repeat=3)]
    assert _evaluated(spark, rows) == [_python(f, env) for f, env in rows]


def test_missing_ids_are_false(spark):
    assert _evaluated(spark, [("a or b", {}), ("not zzz", {}), ("zzz", {"zzz": True})]) == [False, True, True]


def test_formulas_of_one_form_share_a_shape(spark):
    rules = spark.range(500).select(F.concat(F.lit("r"), "id", F.lit(" and  not s"), "id").alias("truth_value"))
    assert [r[0] for r in with_shape(rules).select("shape").distinct().collect()] == ["#1 and not #2"]
    rows = [(f"r{i} and not s{i}", {f"r{i}": True, f"s{i}": i % 2 == 0}) for i in range(500)]
    assert _evaluated(spark, rows) == [i % 2 == 1 for i in range(500)]
