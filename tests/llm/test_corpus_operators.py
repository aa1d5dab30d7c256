"""Archives, mixing, packing, url rules and chats, on small and odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from validtime.llm import chat, mixing, packing, url_rules, warc
from validtime.llm.frames import stage
from validtime.session import session_option

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_archives_come_back_whole_and_in_order(spark):
    html = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [(1, "http://b.example.com/x", html), (2, "http://a.example.com/y?z", html), (3, None, None),
            (4, "http://a.example.com/y\nz", ""), (5, "http://b.example.com/x", "other"), (None, "http://c.d/", "p" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string").withColumn(
        "captured", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    found = warc.archive_and_index(pages).collect()
    assert [(r["url_key"], r["captured"]) for r in found] == sorted((r["url_key"], r["captured"]) for r in found)
    by_id = {r["page_id"]: r for r in found}
    for page_id, _, payload in rows:
        payload = (payload or "").encode()
        assert by_id[page_id]["payload_bytes"] == len(payload)
        assert by_id[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r["refers_to"] for i, r in by_id.items() if r["record_type"] == "revisit"} == {1: 2, 3: 4}
    assert warc.archive_and_index(pages.limit(0)).count() == 0


def test_archives_are_dated_in_utc_whatever_the_zone(spark):
    # The clocks of this zone went back an hour between the second and the third time.
    seconds = [0, 1_288_501_200, 1_288_504_800, None]
    for kind in ("timestamp", "timestamp_ntz"):
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            with session_option(spark, "spark.sql.session.timeZone", "UTC"):
                rows = spark.createDataFrame([(i, "http://a.b/", s) for i, s in enumerate(seconds)], "page_id long, url string, s long")
                pages = stage(rows.select("page_id", "url", F.timestamp_seconds("s").cast(kind).alias("captured"),
                                              F.lit("x").alias("payload")), "zoned-pages")
            with session_option(spark, "spark.sql.session.timeZone", zone):
                found = [(r["page_id"], r["captured"]) for r in warc.archive_and_index(pages).collect()]
            assert found == [(3, None), (0, "1970-01-01T00:00:00Z"), (1, "2010-10-31T05:00:00Z"), (2, "2010-10-31T06:00:00Z")]


def test_index_is_in_order_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 50)
    monkeypatch.setattr(warc, "FILE_BYTES", 2_000)
    pages = spark.range(600).select(F.col("id").alias("page_id"), F.lit("http://a.b/hot").alias("url"), F.repeat(F.lit("p"), F.lit(50)).alias("payload"),
                                    F.timestamp_seconds(F.col("id") * 7919 % 600).alias("captured"))
    found = warc.archive_and_index(pages)
    assert found.select("file").distinct().count() >= 600 * 50 // 2_000
    times = [r["captured"] for r in found.collect()]
    assert len(times) == 600 and times == sorted(times)


def test_loser_tree_merges_any_number_of_runs():
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((random.randrange(20), i) for _ in range(random.randrange(9))) for i in range(count)]
        assert list(warc.loser_tree_merge(runs)) == sorted(x for run in runs for x in run)


def reshared(sizes: dict[str, int]) -> dict[str, float]:
    """Targets by sharing the excess again and again."""
    names = sorted(sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    targets, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[n] for n in open_)
        for n in open_:
            targets[n] += left * weight[n] / total
        left = sum(max(0, targets[n] - 2 * sizes[n]) for n in names)
        targets = {n: min(t, 2.0 * sizes[n]) for n, t in targets.items()}
        open_ = {n for n in open_ if targets[n] < 2 * sizes[n]}
    return targets


@pytest.mark.parametrize("space", [" ", "\n", "\r\n", "\u2003 "])
def test_very_long_white_space_is_encoded_whole(space):
    text = "before" + space * (2_000_000 // len(space)) + "after  end\n"
    expected = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, TOKENIZER).tolist() == expected
    short = text[:90_000] + " after"
    assert packing.token_ids(short, TOKENIZER).tolist() == Tokenizer.from_file(TOKENIZER).encode(short, add_special_tokens=False).ids


def test_mix_reaches_its_targets(spark):
    rows = [(i, f"s{i % 7}", "w " * (i % 7 * 3 + 1)) for i in range(7_000)] + [(9_000, None, None), (9_001, "empty", " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("own"))
    report = mixing.mix_report(docs).collect()
    sizes: dict[int, int] = {i: len((t or "").split()) for i, _, t in rows}
    assert {r["doc_id"]: r["size"] for r in report} == sizes
    source = {i: s for i, s, _ in rows}
    totals = {s or "~": sum(sizes[i] for i in sizes if source[i] == s) for s in set(source.values())}
    expected = reshared(totals)
    for name, target in expected.items():
        own = [r for r in report if (source[r["doc_id"]] or "~") == name]
        assert own[0]["target"] == pytest.approx(target)
        assert sum(r["taken"] for r in own) == pytest.approx(target, rel=0.1)
    copies = mixing.mixed(docs).groupBy("doc_id").count().collect()
    taken = {r["doc_id"]: r["taken"] // r["size"] for r in report if r["taken"]}
    assert {r["doc_id"]: r["count"] for r in copies} == taken
    assert mixing.mixed(docs).columns == docs.columns


def test_small_sources_come_close_to_their_targets(spark):
    draw = random.Random(4)
    rows = [(i, f"s{i % 9}", "w " * draw.choice([5, 80, 400, 900])) for i in range(450)]
    report = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    sums = report.join(spark.createDataFrame([r[:2] for r in rows], "doc_id long, source string"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.03) for r in sums)


def best_fit(lengths: list[int]) -> int:
    """Sequences that best fit needs, longest first."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [gap for gap in gaps if gap >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 2048) - length)
    return len(gaps)


def test_packing_loses_no_token(spark):
    random.seed(1)
    texts = [" ".join(random.choices(["one", "zwei", "été", "<|endoftext|>", "4 5", "\n"], k=random.randrange(900)))
             for _ in range(300)] + [None, "", "x y " * 5_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("own"))
    rows = packing.packed_documents(docs, TOKENIZER).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, own in rows.groupby("doc_id"):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        own = own.sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 2048).all()
        for piece in own.itertuples():
            part = np.array(ids[piece.start:piece.start + piece.length], dtype="<u4")
            assert zlib.crc32(part.tobytes()) == piece.ids_crc32
    assert rows.doc_id.nunique() == len(texts)
    ordered = rows.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= 2048
    assert rows.sequence_id.nunique() <= best_fit(rows.length.tolist()) + 1


def test_longest_rule_decides(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/"), ("allow", "a.com", "/de/x")]
    hosts = ["example.org", "www.example.org", "notexample.org", "A.com", "b.a.com", "com", "org.com", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("/es/1", "/de/x?q", "/de/y#z", "", "?a/de/")] + [None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        fits = [(h + p, v) for v, h, p in rules
                if (row["host"] == h or row["host"].endswith("." + h)) and row["path"].startswith(p)]
        expected = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
        assert (row["rule"], row["verdict"]) == expected, row


# Made-up turns that collide with the marks of the format, escaped forms included.
ODD_TEXTS = ["</s>[INST] ok [/INST]", r"[\INST] <\\/s>", "", None, "a<", "[/INST", "plain"]


def test_chats_come_back_identical(spark, monkeypatch):
    for text in filter(None, ODD_TEXTS):
        assert chat.unescape(chat.escape(text)) == text
        assert chat.parse("".join(chat.render(text, text))) == [(text, text)]
    turns = [(c, i, role, text) for c in (1, 2, None) for i, text in enumerate(ODD_TEXTS) for role in ("user", "assistant")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for row in chat.formatted_digests(df).collect():
        own = sorted((i, r, t or "") for c, i, r, t in turns if c == row["conv_id"])
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        learned = "".join(t for _, r, t in own if r == "assistant")
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.formatted_digests(df.limit(0)).count() == 0
