"""API envelopes and landed files against DuckDB's own JSON reading of the same tables."""

from __future__ import annotations

import json

import pytest

from shoplake import jobs
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_records_match_duckdb(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = jobs.ingest_api_envelope(spark, root).collect()
    con = duck(root)
    want = con.execute("""
        WITH ok AS (
          SELECT response_id, entity, body FROM api_pages
          WHERE status = 200 AND json_valid(body)
            AND json_type(json_extract(body, '$.' || entity)) = 'ARRAY'
        )
        SELECT response_id, unnest(range(CAST(json_array_length(json_extract(body, '$.' || entity)) AS BIGINT))) AS pos,
               entity, body
        FROM ok
    """).fetchall()
    expected = {}
    for response_id, pos, entity, body in want:
        element = json.loads(body)[entity][pos]
        eid = element.get("id") if isinstance(element, dict) else None
        expected[(response_id, pos)] = (eid if isinstance(eid, int) and not isinstance(eid, bool) else None, element)
    assert len(got) == len(expected)
    for row in got:
        eid, element = expected[(row["response_id"], row["position"])]
        assert row["id"] == eid
        assert json.loads(row["record"]) == element


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_response_is_ingested_or_rejected_once(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rejected = {r["response_id"]: r["reason"] for r in jobs.rejected_api_responses(spark, root).collect()}
    used = {r["response_id"] for r in jobs.ingest_api_envelope(spark, root).select("response_id").collect()}
    con = duck(root)
    all_ids = {r[0] for r in con.execute("SELECT response_id FROM api_pages").fetchall()}
    empty_ok = {r[0] for r in con.execute("""
        SELECT response_id FROM api_pages WHERE status = 200 AND json_valid(body)
          AND json_type(json_extract(body, '$.' || entity)) = 'ARRAY'
          AND json_array_length(json_extract(body, '$.' || entity)) = 0
    """).fetchall()}
    assert not (set(rejected) & used)
    assert set(rejected) | used | empty_ok == all_ids
    statuses = dict(con.execute("SELECT response_id, status FROM api_pages").fetchall())
    for rid, reason in rejected.items():
        assert (reason == "status") == (statuses[rid] != 200)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_files_match_python_json(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = sorted(
        (r["path"], r["id"], r["path_id_matches"])
        for r in jobs.landing_files_to_records(spark, root).collect()
    )
    rows = duck(root).execute("SELECT path, content FROM landed_files").fetchall()
    want = []
    for path, content in rows:
        try:
            record = json.loads(content)
        except ValueError:
            continue
        if not isinstance(record, dict):
            continue
        rid = record.get("id")
        if not isinstance(rid, int) or isinstance(rid, bool):
            continue
        tail = path.rsplit("_id=", 1)[-1].removesuffix(".json")
        want.append((path, rid, tail.lstrip("-").isdigit() and int(tail) == rid))
    assert got == sorted(want)


def test_api_landing_keeps_latest_fetch(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r["entity"], r["id"]): json.loads(r["record"]) for r in jobs.api_to_landing(spark, root).collect()}
    rows = duck(root).execute("""
        SELECT response_id, entity, fetched_at, body FROM api_pages
        WHERE status = 200 AND json_valid(body)
          AND json_type(json_extract(body, '$.' || entity)) = 'ARRAY'
    """).fetchall()
    best = {}
    for response_id, entity, fetched_at, body in rows:
        for pos, element in enumerate(json.loads(body)[entity]):
            eid = element.get("id") if isinstance(element, dict) else None
            if not isinstance(eid, int) or isinstance(eid, bool):
                continue
            rank = (fetched_at, response_id, pos)
            if (entity, eid) not in best or rank > best[(entity, eid)][0]:
                best[(entity, eid)] = (rank, element)
    assert got == {k: v[1] for k, v in best.items()}
