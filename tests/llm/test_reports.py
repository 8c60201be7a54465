"""Every column of the report jobs, against plain Python over the same made-up documents."""

import hashlib
import os
import zlib

import pytest
import sentencepiece

from churnlens.llm.bpe import byte_bpe_round_trip
from churnlens.llm.pii import personal_data_report
from churnlens.llm.secret_scan import secret_report
from churnlens.llm.sharding import balanced_shards
from churnlens.llm.token_counts import token_budget_report
from churnlens.llm.toxicity import toxicity_scores


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_toxicity_report(spark, sf0001):
    rows = toxicity_scores(spark, sf0001).collect()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    clean = [r for r in rows if r.held_out and labels.get(r.doc_id) == 0]
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)
