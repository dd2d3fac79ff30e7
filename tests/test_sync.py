"""The incremental load against a brute-force count, and a replay that changes nothing."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq

from . import brute_force as B


def _expected(path):
    files = pq.read_table(os.path.join(path, "export_files.parquet")).to_pandas()
    con = duckdb.connect()
    before = {("ledger", c): w for c, w in con.sql(
        f"SELECT company, max(alter_id) FROM read_parquet('{path}/mst_ledger.parquet') GROUP BY 1").fetchall()}
    before.update({("voucher", c): w for c, w in con.sql(
        f"SELECT company, max(alter_id) FROM read_parquet('{path}/trn_voucher.parquet') GROUP BY 1").fetchall()})
    accepted, rejected = defaultdict(set), defaultdict(int)
    company_of = dict(zip(files.file_id, files.company))
    for entity, request in (("ledger", "LEDGER"), ("voucher", "VOUCHER")):
        rows = [(r.file_id, r.company, r.fmt, r.body, r.encoding) for r in files.itertuples() if r.request == request]
        if entity == "voucher":
            acc, rej = B.vouchers(rows)
            for fid, _, reason in rej:
                rejected[(entity, company_of[fid])] += 1
            keyed = [(a[2], a[3], a[4]) for a in acc]
        else:
            keyed = []
            for fid, company, fmt, body, enc in rows:
                text, status, _ = B.triage(body, enc)
                if status != "ok":
                    continue
                getters, _ = B.records(text, fmt, "LEDGER")
                for g in getters:
                    if g("ALTERID") is not None and not B.is_int(g("ALTERID")):
                        rejected[(entity, company)] += 1
                    elif not g("GUID"):
                        rejected[(entity, company)] += 1
                    else:
                        keyed.append((company, g("GUID"), B.integer(g("ALTERID"))))
        for company, guid, alter_id in keyed:
            if not guid:
                rejected[(entity, company)] += 1
            elif alter_id > before.get((entity, company), 0):
                accepted[(entity, company)].add((guid, alter_id))
    out = {}
    for key in set(before) | set(accepted) | set(rejected):
        wm = before.get(key, 0)
        top = max([a for _, a in accepted[key]], default=0)
        out[key] = (len(accepted[key]), rejected[key], wm, max(wm, top))
    return out


def test_every_master_is_the_newest_of_stored_and_landed(spark, small_books_dir):
    from ledgerspark import jobs
    from ledgerspark.sources import masters
    files = spark.read.parquet(f"{small_books_dir}/export_files.parquet")
    landed_at = {r.file_id: r.landed_at for r in files.select("file_id", "landed_at").collect()}
    kinds = {"ledger": ("mst_ledger", masters.ingest_ledgers), "group": ("mst_group", masters.ingest_groups),
             "stock_item": ("mst_stock_item", masters.ingest_stock_items), "voucher_type": ("mst_voucher_type", masters.ingest_voucher_types),
             "cost_centre": ("mst_cost_center", masters.ingest_cost_centres), "unit": (None, masters.ingest_units),
             "stock_group": (None, masters.ingest_stock_groups), "godown": (None, masters.ingest_godowns)}
    best = {}
    for entity, (table, parse) in kinds.items():
        stored = spark.read.parquet(f"{small_books_dir}/{table}.parquet").collect() if table else []
        for row in [*stored, *parse(files).collect()]:
            r = row.asDict()
            if r["guid"]:
                place = (r["alter_id"], "file_id" in r, landed_at.get(r.get("file_id")), r.get("file_id"), r.get("record_no"))
                parent = r.get("parent_group", r.get("parent"))
                key = (r["company"], entity, r["guid"])
                if key not in best or place[:2] > best[key][0][:2] or place[:2] == best[key][0][:2] and place > best[key][0]:
                    best[key] = (place, r["alter_id"], r["name"], parent)
    found = {(r.company, r.entity, r.guid): (r.alter_id, r.name, r.parent) for r in jobs.sync_masters(spark, small_books_dir).collect()}
    assert found == {key: value[1:] for key, value in best.items()}
