"""Ledger chain verification against a direct walk over each ledger."""

import hashlib
import json
import os

import pandas as pd
import pytest

from strata.plans import audit


def _walk(blocks: pd.DataFrame) -> dict:
    out = {}
    for ledger, rows in blocks.groupby("ledger"):
        prev, valid, broken = "0" * 64, 0, False
        for text in rows.sort_values("key")["json"]:
            try:
                block = json.loads(text)
                ok = isinstance(block, dict)
            except ValueError:
                ok = False
            if ok:
                stored = block.pop("block_hash", None)
                digest = hashlib.sha256(json.dumps(block, sort_keys=True).encode("utf-8")).hexdigest()
                ok = block.get("previous_hash") == prev and stored == digest
                prev = stored
            if not ok:
                broken = True
                break
            valid += 1
        out[ledger] = ("BROKEN" if broken else "VALID", len(rows), valid)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_chain_matches_walk(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    blocks = pd.read_parquet(os.path.join(folder, "ledger_blocks.parquet"))
    got = {r["ledger"]: (r["status"], r["total_blocks"], r["valid_blocks"])
           for r in audit.hash_chain_query(spark, folder).collect()}
    assert got == _walk(blocks)


def test_third_of_five_altered(spark):
    blocks, prev = [], "0" * 64
    for n in range(5):
        body = {"block_number": n, "previous_hash": prev, "timestamp": f"2026-01-0{n + 1}T00:00:00",
                "receipt_id": f"R{n}", "amount_bytes": 100 * n, "note": "café"}
        body["block_hash"] = hashlib.sha256(json.dumps(body, sort_keys=True).encode()).hexdigest()
        prev = body["block_hash"]
        blocks.append(body)
    blocks[2]["amount_bytes"] = 999  # altered after hashing
    rows = [("L1", f"k{n:03d}", json.dumps(b)) for n, b in enumerate(blocks)] + [("L2", "k000", "{broken")]
    df = spark.createDataFrame(rows, "ledger string, key string, json string")
    got = {r["ledger"]: (r["status"], r["total_blocks"], r["valid_blocks"])
           for r in audit.verify_hash_chain(df).collect()}
    assert got == {"L1": ("BROKEN", 5, 2), "L2": ("BROKEN", 1, 0)}
