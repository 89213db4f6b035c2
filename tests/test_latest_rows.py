"""The row kept of each key, with and without keys that hold a large share of the rows; tables written when needed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from workforge.functions.text import pack_texts, unpack_texts
from workforge.operators import dedup
from workforge.operators.dedup import latest_rows
from workforge.sources.schemas import SURVEY


def _answers(spark):
    """Made-up answers: one id with 60 rows in two spellings, others with one or two."""
    day = dt.datetime(2025, 1, 1)
    rows = [("hot " if i % 2 else "HOT", "E1", None, "2025-Q1", "Growth", str(i % 5), day + dt.timedelta(days=i % 7), f"f{i % 3}") for i in range(60)]
    rows += [(f"r{i % 15}", "E2", "Sales", "2025-Q1", "Growth", str(i), day, "f1") for i in range(20)] + [(" ", "E3", None, None, None, None, day, "f1")]
    return spark.createDataFrame(rows, SURVEY.landed_schema)


def test_crowded_keys_keep_the_same_row(spark):
    answers = _answers(spark)
    kept = {r.record_key: r for r in latest_rows(answers, SURVEY).collect()}
    assert kept.keys() == {"hot", *(f"r{i}" for i in range(15))}
    assert (kept["hot"].dw_load_date, kept["hot"].dw_source_file, kept["hot"].score) == (dt.datetime(2025, 1, 7), "f2", "1")  # "hot " sorts after "HOT"
    assert [kept[f"r{i}"].score for i in range(15)] == [max(str(i), str(i + 15)) if i < 5 else str(i) for i in range(15)]  # compared as text
    assert {r.record_key: r for r in latest_rows(answers, SURVEY, crowd=10).collect()} == kept


def test_only_rows_of_crowded_keys_are_sorted_before_the_shuffle(spark):
    def plan(crowd):
        return latest_rows(_answers(spark), SURVEY, crowd)._jdf.queryExecution().executedPlan().toString()

    assert "WindowGroupLimit" not in plan(100)
    assert "WindowGroupLimit" in plan(10)


def test_packed_texts_come_back_and_sort_like_their_columns(spark):
    values = [None, "", " ", "a", "a\x00", "a\x01b", "\x02", "\x02\x05", "\x02\x04\x03", "\x00", "\x01", "é\n,"]  # made up, with the marks themselves
    pairs = spark.createDataFrame([(a, b) for a in values for b in values], "a string, b string")
    packed = pairs.withColumn("p", pack_texts(["a", "b"]))
    back = packed.select(*unpack_texts(F.split("p", "\x01"), ["a", "b"])).collect()
    assert sorted(back, key=repr) == sorted(pairs.collect(), key=repr)
    in_order = [tuple(r)[:2] for r in packed.orderBy("p").collect()]
    assert in_order == [tuple(r) for r in pairs.orderBy("a", "b").collect()]


def test_rows_are_shuffled_with_their_texts_as_one(spark):
    plan = latest_rows(_answers(spark), SURVEY)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange hashpartitioning") :]
    assert "AS _texts" in shuffled and "_texts" in plan[: plan.index("Exchange hashpartitioning")]


def test_a_large_table_is_sorted_by_more_tasks(spark, monkeypatch):
    answers = _answers(spark)
    kept = sorted(latest_rows(answers, SURVEY).collect(), key=repr)
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 4)
    rows = latest_rows(answers, SURVEY)
    assert rows.rdd.getNumPartitions() == 21  # of 81 rows
    assert sorted(rows.collect(), key=repr) == kept
