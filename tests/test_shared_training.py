"""Test that queries that apply or describe saved models avoid unnecessary work during training."""

from loadline.frames import create_small_df, union_by_name
from loadline.operators.features import samples
from loadline.schemas import TABLES, ddl


def test_sequences_are_built_after_shuffle(spark, capsys):
    days = spark.range(9).selectExpr(
        "id AS record_id",
        "1L AS driver_id",
        "int(id) AS steps",
        "nullif(int(id), 3) AS avg_hr",
    )
    history = union_by_name(create_small_df(spark, ddl(TABLES["driver_history"])), days)
    sequences = samples(history).select("record_id", "seq")
    sequences.explain()
    assert "array(" not in capsys.readouterr().out.split("Exchange", 1)[1]
    readings = [[day, None if day == 3 else day, None, None] for day in range(8)]
    assert sorted(sequences.collect()) == [(7, readings[:7]), (8, readings[1:])]
