"""Archives of made-up pages whose ids repeat, and token files that continue each other."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomwatch.llm import token_archive, web_archive
from roomwatch.llm.tokens import default_tokenizer


def test_different_pages_of_one_id_keep_their_payloads(spark, scratch):
    copied, other = "copied " * 30, "of its own " * 30
    rows = [(1, copied), (2, copied), (2, other), (3, other), (3, other), (None, copied), (4, ""), (4, None), (5, "short"), (6, "short")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("http://a.org/\r\nx"))
    pages = pages.withColumns({c: F.lit(1) for c in ("digest", "refers_to", "size", "block")})
    web_archive.write_archives(pages, f"{scratch}/warc")
    got = web_archive.read_archives(spark, f"{scratch}/warc").collect()
    assert {r.payload.decode() for r in got if r.record_type == "response"} == {copied, other, "", "short"}
    kinds = sorted((r.page_id or "", r.payload_digest[:8], r.record_type, r.refers_to or "") for r in got)
    digest = {t: hashlib.sha256(t.encode()).hexdigest()[:8] for t in (copied, other, "", "short")}
    assert kinds == sorted([("1", digest[copied], "response", ""), ("2", digest[copied], "revisit", "1"), ("2", digest[other], "response", ""),
                            *[("3", digest[other], "revisit", "2")] * 2, ("", digest[copied], "response", ""),
                            *[("4", digest[""], "response", "")] * 2, ("5", digest["short"], "response", ""), ("6", digest["short"], "response", "")])
    web_archive.write_archives(pages.limit(0), f"{scratch}/none")
    assert web_archive.read_archives(spark, f"{scratch}/none").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder")
def test_token_files_continue_each_other(spark, scratch):
    random = np.random.default_rng(6)
    rows = [(i, " ".join(f"w{w}" for w in random.integers(0, 99, random.integers(0, 60)))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    token_archive.write_token_files(docs, f"{scratch}/t", default_tokenizer())
    spark.conf.set(merge, "true")
    files = [f for f in os.listdir(f"{scratch}/t") if re.match("part-", f)]
    start = 0
    for i, row in enumerate(token_archive.read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect()):
        assert (row.doc_id, row.start, 4 * row.n_tokens) == (i, start, len(row.ids))
        start += row.n_tokens
    assert i == 899 and len(files) > 1
