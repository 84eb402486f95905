"""The command line lists the queries and runs one of them."""

from __future__ import annotations

from shoplake.__main__ import _queries, main


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "revenue_by_category" in names and "landing_to_gold" in names
    assert set(names) == set(_queries())


def test_query_writes_its_result(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/revenue"
    assert main(["query", "revenue_by_category", "--source", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
