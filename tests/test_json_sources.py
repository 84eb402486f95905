"""Landed JSON in both layouts reads to the same records against the declared schema."""

from __future__ import annotations

import json
import os

import pytest

from shoplake.sources.tables import current_records, read_docs, read_json_records
from tests.compare import assert_same, spark_rows


def test_json_lines_and_pretty_printed_give_same_rows(spark, data_dir, scratch_dir):
    docs = current_records(read_docs(spark, f"{data_dir}/sf0.001", "carts")).drop("landed_at")
    lines_dir = f"{scratch_dir}/carts_lines"
    docs.write.json(lines_dir)
    pretty_dir = f"{scratch_dir}/carts_pretty"
    os.makedirs(pretty_dir)
    for i, text in enumerate(docs.toJSON().take(25)):
        with open(f"{pretty_dir}/cart_{i}.json", "w") as fh:
            json.dump(json.loads(text), fh, indent=2)
    from_lines = read_json_records(spark, lines_dir, "carts")
    assert_same(from_lines, spark_rows(docs))
    from_pretty = read_json_records(spark, pretty_dir, "carts", multiline=True)
    assert from_pretty.count() == 25
    assert from_pretty.join(from_lines, list(from_lines.columns[:1]), "left_anti").count() == 0
    with pytest.raises(Exception):
        read_json_records(spark, pretty_dir, "carts", multiline=False).collect()
