"""Mixing, address and licence rules, tokens and classifiers over odd rows."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import license_scan, mixing, piece_encoding, quality, token_counts, toxicity, url_filter

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def test_mix_meets_targets(docs, no_docs):
    placed, passages = mixing.mix_sources(docs, block_words=16)
    taken = {(r.row, r.copy): r.taken for r in passages.groupBy("row", "copy").agg(F.sum("n_words").alias("taken")).collect()}
    rows = placed.collect()
    assert len(rows) == docs.count() and sum(r.size for r in rows) > 60000
    by_target = {}
    for r in rows:
        own = taken.get((r.row, r.copy), 0)
        assert own <= 2 * r.size
        by_target.setdefault((r.source_size, r.target), []).append(own)
    assert all(abs(sum(t) - target) <= 1 for (_, target), t in by_target.items())
    assert sum(target for _, target in by_target) == pytest.approx(1.5 * sum(r.size for r in rows))
    mixed = mixing.mixed_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == pytest.approx(sum(taken.values()), abs=4)
    assert mixing.mix_sources(no_docs)[1].count() == 0 == mixing.mixed_documents(no_docs).count()


def test_mix_targets_and_draws_per_shard(spark):
    # Made-up documents: a word says which source and place it comes from.
    sizes = {"a": 9000, "b": 700, "c": 4000, "d": 2500, None: 300}
    rows = [(i, s, " ".join(f"{s}:{i}:{j}" for j in range(n // 10))) for s, n in sizes.items() for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    placed, passages = mixing.mix_sources(docs, block_words=10, shard_slots=100)

    weight = dict(zip(sizes, (5, 2, 1, 5, 2)))
    targets, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while full := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]}:
        targets |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    targets |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    source_of = {r.row: r.source for r in docs.select("source", mixing.document_key().alias("row")).collect()}
    for r in placed.collect():
        assert r.target == pytest.approx(targets[source_of[r.row]]) and r.source_size == sizes[source_of[r.row]]

    drawn = [(r.shard, source_of[r.row]) for r in passages.collect()]
    shards = max(s for s, _ in drawn) + 1
    for source in sizes:  # every shard has about its share of each source, and not all the same
        share = [drawn.count((s, source)) for s in range(shards - 1)]
        mean = sum(share) / len(share)
        assert all(abs(n - mean) <= 5 * mean ** 0.5 + 1 for n in share) and len(set(share)) > 1

    by_row = {r.row: (r.source, r.doc_id) for r in docs.withColumn("row", mixing.document_key()).collect()}
    in_order = [(*by_row[r.row], r.first_word) for r in passages.orderBy("slot").collect()]
    mixed = mixing.mixed_documents(docs, block_words=10, shard_slots=10 ** 6).collect()
    assert [(r.source, r.doc_id, int(r.text.split()[0].split(":")[2])) for r in mixed] == in_order


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 7, 1000):
        column = mixing.permuted(F.col("id"), F.lit(size), F.lit(3))
        assert sorted(r[0] for r in spark.range(size).select(column).collect()) == list(range(size))


def test_url_rules_and_links(spark):
    rules = [("good.org", "/", "allow"), ("bad.com", "/", "block"), ("good.org", "/private", "block")]
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [  # made-up pages
        (1, "HTTP://www.Good.ORG/a?b", link("friend.net"), "x"), (2, "https://good.org/private/1", None, "x"),
        (3, "http://bad.com/a#b", "", "x"), (4, "http://spam.net/a", link("bad.com"), "x"), (5, "http://friend.net", None, "x"),
        (6, None, None, "x"), (7, "no address", "", "x"), (8, "http://notgood.org/a", None, "x"), (8, "http://notgood.org/a", None, "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, rules).collect()}
    assert got == {
        1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("good.org", "/private/1", "good.org/private", "block"),
        3: ("bad.com", "/a", "bad.com/", "block"), 4: ("spam.net", "/a", None, "block"), 5: ("friend.net", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("notgood.org", "/a", None, "allow")}
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_linkers_of_a_blocked_host_do_not_shield_each_other(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    for linkers in (2, 40):  # made-up pages
        pages = [(0, "http://bad.com/", link("worse.com")), (-1, "http://worse.com/", link("bad.com")),
                 (-2, "http://news.net/", link("bad.com", "a.org", "b.org", "c.org"))]
        pages += [(i, f"http://spam{i}.net/", link("bad.com")) for i in range(1, linkers + 1)]
        judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                       [("bad.com", "/", "block"), ("worse.com", "/", "block")]).collect()
        assert {r.page_id for r in judged if r.verdict == "allow"} == {-2}
        assert all(0 <= r.distrust <= 1 for r in judged)


def test_many_careless_links_do_not_shield_a_host(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    for linkers in (5, 500):  # made-up pages: each trusted host gives the spam host a tenth of its links
        others = [f"site{i}.net" for i in range(9)]
        pages = [(0, "http://bad.com/", ""), (1, "http://spam.net/", link("bad.com")), (2, "http://friend.net/", link("bad.com", *others))]
        pages += [(10 + i, f"http://n{i}.org/", link("spam.net", *others)) for i in range(linkers)]
        judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                       [("org", "/", "allow"), ("bad.com", "/", "block")])
        verdicts = {r.page_id: r.verdict for r in judged.filter("page_id < 10").collect()}
        assert verdicts == {0: "block", 1: "block", 2: "allow"}


def test_licence_places(docs, no_docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    exact = {(m.label, m.start) for m in found[10].matches if m.base}
    assert exact == {("mit", 1), ("apache-2", 5), ("cc-by-nc", 10)}
    assert [(m.label, m.start) for m in found[12].matches] == [("mit", 0)] and found[12].matches[0].agreement < 1
    assert found[0].n_words == 0 == found[1].n_words and found[14].n_words == 270 and not found[14].matches
    assert license_scan.scan_licenses(no_docs).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_tokens_match_the_libraries(docs, no_docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    file, model = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    library, pieces = Tokenizer.from_file(file), SentencePieceProcessor(model_file=model)
    for r in token_counts.count_tokens(docs.filter("doc_id IS NOT NULL"), file).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False)), r
    for r in piece_encoding.encode_documents(docs.filter("doc_id IS NOT NULL"), model).collect():
        assert list(r.ids) == pieces.encode(texts[r.doc_id]), r.doc_id
        assert r.round_trip == ("▁" not in texts[r.doc_id])
    assert token_counts.count_tokens(no_docs, file).count() == 0 == piece_encoding.encode_documents(no_docs, model).count()


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs tokenizer files")
def test_new_words_take_bounded_memory():
    encoder = piece_encoding.Encoder(piece_encoding.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    letters = np.random.default_rng(5).choice(list("etaoinshr"), (70_000, 9))  # made-up words, nearly all different
    text = " ".join(map("".join, letters))
    tracemalloc.start()
    try:
        ids = next(encoder.encode([text]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert piece_encoding.decode(ids, encoder.pieces) == text
    assert peak < 80e6


def test_pair_sum_identity():
    machine = quality.FactorisationMachine()
    features = quality.describe("Some words, some marks!", None)
    x, v = machine.values(features), machine.factors[features]
    pairs = sum(x[i] * x[j] * (v[i] @ v[j]) for i in range(len(x)) for j in range(i + 1, len(x)))
    assert machine.score(features) == pytest.approx(1 / (1 + np.exp(-pairs)))


def test_classifiers_on_held_out_texts(spark, docs, no_docs):
    random = np.random.default_rng(4)  # made-up texts: "grubnik" stands for an insult
    word = lambda: "".join(random.choice(list("aeioulmnrst"), 5))
    rows = []
    for i in range(600):
        words = [word() for _ in range(40)]
        toxic, junk = i % 4 == 0, i % 3 == 0
        words[5:6] = ["Grubnik!"] if toxic else words[5:6]
        text = " ### ".join(words) if junk else " ".join(words)
        rows.append((i, text, len(text), int(not junk), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int, toxic int").cache()
    labels = table.select("doc_id", "quality", "toxic")
    for scored, label in ((toxicity.score_toxicity(table, labels), "toxic"), (quality.score_quality(table, labels), "quality")):
        right = scored.join(labels, "doc_id").filter("held_out").select(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int")))
        assert right.first()[0] > 0.95, label
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    for score in (toxicity.score_toxicity, quality.score_quality):
        assert score(docs, labels).filter("score BETWEEN 0 AND 1").count() == docs.count()
        assert score(no_docs, labels).count() == 0 and score(docs, labels.limit(0)).count() == docs.count()


def test_rare_toxicity_is_found(spark):
    # Made-up texts: "grubnik" stands for an insult in one of 640 texts.
    words = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(500))))
    toxic = F.col("id") % 640 == 0
    table = spark.range(25600).select(F.col("id").alias("doc_id"), toxic.cast("int").alias("toxic"), F.concat_ws(
        " ", words, F.when(toxic, "grubnik")).alias("text"))
    kept = toxicity.drop_toxic(table, table.select("doc_id", "toxic"))
    assert {r.toxic: r["count"] for r in kept.groupBy("toxic").count().collect()} == {0: 25560}


def test_texts_are_searched_once_for_traits(spark, capsys):
    texts = spark.createDataFrame([(1, "Bad apple"), (2, "good"), (3, None), (4, "badly")], "doc_id long, text string")
    found = toxicity.texts_holding(texts, {"bad", "appl-", "other"})
    assert {r.doc_id: r.traits for r in found.collect()} == {1: ["appl-", "bad"]}
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
