"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows built here.

All texts are made up for the tests, control strings and odd characters included.
"""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import time
from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from abonent.llm import archive, chat, language, licenses, near_copies, neighbours, packing, phrases, pieces, repeats
from abonent.operators.components import connected_components
from abonent.llm.frames import tokenizer_file

DOCS = "doc_id long, text string, lang string, run string, head string"  # the last two clash with inner names
ODD = ["", None, " ", "é", "word", "one two", "a" * 3000, "  spaced   out \n\n text", "日本語 😀 ▁ <s> <|endoftext|>"]


def _texts(n: int = 60) -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(n)]
    edited = [b.replace(b.split()[9], "changed", 1) for b in base[:20]]
    quoting = [f"{a[:90]} {base[7][40:160]} {a[90:]}" for a in base[30:40]]
    return [*base, *edited, *quoting, *base[:5], base[0], *ODD, *ODD]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_pieces_equal_the_library(docs, none):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = _texts()
    for r in pieces.encode_documents(docs, model).collect():
        ids = [*library.encode(texts[r.doc_id] or ""), library.eos_id()]
        assert r.ids == ids and r.decoded == library.decode(ids) and r.n_tokens == len(ids)
    assert pieces.encode_documents(none, model).count() == 0


def test_fingerprints_follow_edits(docs, none):
    rows = {r.doc_id: r for r in phrases.compare_with_edits(docs).collect()}
    texts = [t or "" for t in _texts()]
    assert len(rows) == len(texts)
    by_text = defaultdict(set)
    for i, r in rows.items():
        following = texts[(i + 1) % len(texts)]
        quarter = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - quarter] + following[:quarter]
        by_text[texts[i]].add(r.fingerprint)
        assert r.edited_fingerprint == phrases.as_text(phrases.fingerprint(edited))
        assert r.near_next == phrases.likeness(phrases.fingerprint(texts[i]), phrases.fingerprint(following))
        assert 0 <= r.near_edited <= 1
    assert all(len(x) == 1 for x in by_text.values())
    assert phrases.compare_with_edits(none).count() == 0


def _plain_phrases(text: str) -> set[str]:
    """Phrases by the definition: again and again the shortest stretch that is not in the dictionary yet."""
    known, phrase = set(), ""
    for letter in text:
        phrase += letter
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def test_likeness_is_the_overlap_of_phrase_sets(docs):
    """Exact where both sets fit a fingerprint, an estimate beyond."""
    texts = [t or "" for t in _texts()]
    exact = 0
    for r in phrases.compare_with_edits(docs).collect():
        own, following = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
        edited = own[: len(own) - len(own) // 4] + following[: len(own) // 4]
        for other, near in ((edited, r.near_edited), (following, r.near_next)):
            a, b = _plain_phrases(own), _plain_phrases(other)
            overlap = len(a & b) / len(a | b) if a | b else 1.0
            small = len(a | b) <= phrases.KEPT
            exact += small
            assert abs(near - overlap) < (1e-9 if small else 0.2), (r.doc_id, near, overlap)
    assert exact > 20


@pytest.mark.parametrize("ids", [[2**60 + 12345678901234567 * i for i in range(40)], [2**63 - 1 - i for i in range(39, -1, -1)], [None] * 40, [None, *range(39)]])
def test_fingerprints_of_large_and_missing_ids(spark, ids):
    texts = [f"{i:02} made up text" for i in range(40)]
    table = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(3)
    found = phrases.compare_with_edits(table).collect()
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, [*texts[1:], texts[0]], strict=True)]
    want = [(i, hashlib.sha256(e.encode()).hexdigest()) for i, e in zip(ids, edited, strict=True)]
    assert sorted(map(repr, ((r.doc_id, r.edited_sha256) for r in found))) == sorted(map(repr, want))


def _brute_groups(texts, words, percent):
    sets = []
    for t in texts:
        found = near_copies._WORD.findall((t or "").encode().lower())
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_copies_equal_brute_force(docs, none, words, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, words, percent).collect()}
    assert got == dict(enumerate(_brute_groups(_texts(), words, percent)))
    assert near_copies.near_copies(none).count() == 0


def test_large_buckets_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    monkeypatch.setattr(near_copies, "GUIDES", 2)
    rng = random.Random(8)
    pages = [[f"w{p}x{i}" for i in range(60)] for p in range(3)]
    texts = []
    for i in range(150):  # of each page some copies are close to each other and some are not
        words = list(pages[i % 3])
        for at in rng.sample(range(60), rng.randint(0, 4)):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    want = _brute_groups(texts, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == dict(enumerate(want))
    assert 3 < len({g for _, g in want}) < 150


@pytest.mark.parametrize("outside", [0, 5])
def test_copies_of_one_page_are_sent_a_few_times(spark, outside):
    n = 20_000
    members = spark.range(n).select(F.col("id").alias("head"), F.lit(1).cast("long").alias("bucket"), F.lit(n).cast("long").alias("size"))
    within = near_copies._within_parts(members, 8)
    assert n <= within.count() < 1.1 * n
    assert within.groupBy("bin").count().agg(F.max("count")).first()[0] < 1.3 * near_copies.BLOCK
    groups = spark.range(outside, n).select(F.col("id").alias("node"), F.lit(outside).alias("component"))
    across = near_copies._across_parts(members.select("head", "bucket"), groups)
    sent = {r["head"]: r["count"] for r in across.groupBy("head").count().collect()}
    assert len(sent) == (n if outside else 0)
    assert all(times == 1 for head, times in sent.items() if head >= outside)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize(("length", "fan_out"), [(50, 4096), (100, 4096), (50, 2)])
def test_repeats_equal_brute_force(docs, none, length, fan_out, monkeypatch):
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    seen, want = {}, {}
    for i, t in enumerate(_texts()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        windows = [data[k : k + length] for k in range(len(data) - length + 1)]
        for k, w in enumerate(windows):
            if seen.setdefault(w, i) < i:
                gone[k : k + length] = True
        want[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = repeats.find_repeats(docs, length, keep=("lang",)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want and {r.lang for r in found} == {"x"}
    assert repeats.find_repeats(none, length).count() == 0


def test_messages_stay_few_and_reach_their_address():
    entries, written = 20_000, {}
    for blocks in (64, 512):
        routes, rng = repeats.Routes(blocks, 8), np.random.default_rng(1)
        to = rng.integers(0, routes.size, entries).astype("<u4")
        sent = routes.deal(5, 0, repeats.CROWDS, [to, np.arange(entries)])
        written[blocks] = len(sent)
        for step in range(1, routes.steps):
            read = [(node, repeats._unpack(kind, repeats._messages([(node, kind, rows)]))) for node, kind, rows in sent]
            sent = [m for node, columns in read for m in routes.deal(node, step, repeats.CROWDS, columns)]
        got = []
        for node, kind, rows in sent:
            address, entry = repeats._unpack(kind, repeats._messages([(node, kind, rows)]))
            assert (address == node).all()
            got += zip(entry.tolist(), address.tolist(), strict=True)
        assert sorted(got) == list(enumerate(to.tolist()))
    assert written[64] == written[512] == 8


def test_language_on_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["the", "ing", "tion", "and"], "bb": ["eau", "oui", "que", "elle"], "cc": ["sch", "ung", "ein", "der"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=2)) for _ in range(20)), k) for i, k in enumerate(rng.choices(list(parts), k=300))]
    rows += [(900, None, "aa"), (901, "123 ...", None), (902, "", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.filter("doc_id % 4 != 2"))
    found = language.identify(table, model).collect()
    held = [r for r in found if r.doc_id % 4 == 2 and r.doc_id < 900]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"} and all(0 <= r.score <= 1 for r in found)
    assert language.fit(table.limit(0)).languages == []


def test_unlabelled_documents_stay_in_the_corpus(spark):
    rows = [(1, "plain words", None), (2, "слова", None), (3, "123 ...", None), (4, "", None), (5, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, table, "").collect()} == {1, 2}


def test_archive_round_trip(spark, scratch):
    big = "<p>" + "x" * 1200
    rows = [(1, "http://a", big), (2, "http://b\r\nX: y", big), (3, None, "small"), (4, "u", "small"), (5, "v", None), (None, "w", "ñ")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("address", F.lit("clash"))
    archive.write_archive(pages, scratch + "/archive")
    got = {r.page_id: r for r in archive.read_archive(spark, scratch + "/archive").collect()}
    assert {i: (bytes(r.payload).decode(), r.record_type, r.refers_to) for i, r in got.items()} == {
        1: (big, "revisit", 2), 2: (big, "response", None), 3: ("small", "response", None),
        4: ("small", "response", None), 5: ("", "response", None), None: ("ñ", "response", None),
    }
    assert spark.read.parquet(scratch + "/archive/payloads").count() == 4


def test_whole_records_are_rebuilt(spark, scratch):
    """Byte for byte, dates and revisits included."""
    html = "<p>é</p>" * 200
    rows = [(1, "http://a", html), (2, "http://b", html), (3, None, "short")]
    fetched = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/archive", fetched)
    got = {r.page_id: bytes(r.record) for r in archive.read_archive(spark, scratch + "/archive").select(
        "page_id", archive.record_bytes().alias("record")).collect()}

    def record(kind, page, url, body, more="", length=None):
        digest = hashlib.sha1(body).hexdigest()
        target = f"WARC-Target-URI: {url}\r\n" if url else ""
        head = (
            f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page}>\r\nWARC-Date: 2025-03-01T12:00:00Z\r\n{target}"
            f"WARC-Payload-Digest: sha1:{digest}\r\n{more}Content-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(body) if length is None else length}\r\n\r\n"
        )
        return head.encode() + (body if length is None else b"") + b"\r\n\r\n"

    profile = "WARC-Refers-To: <urn:page:2>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    assert got == {
        1: record("revisit", 1, "http://a", html.encode(), profile, 0), 2: record("response", 2, "http://b", html.encode()),
        3: record("response", 3, None, b"short"),
    }


def test_archive_keeps_one_payload_of_repeated_rows(spark, scratch):
    rows = [(1, "u", "page " * 300)] * 3 + [(2, "v", "page " * 300), (2, "v", "other"), (7, "w", "other")] + [(None, "x", "lone")] * 2
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/archive")
    got = archive.read_archive(spark, scratch + "/archive").collect()
    assert sorted((r.page_id or 0, bytes(r.payload).decode()) for r in got) == sorted((i or 0, html) for i, _, html in rows)
    assert spark.read.parquet(scratch + "/archive/payloads").count() == 3


def test_packing_places_every_token_once(docs, none):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    table = packing.pack_documents(docs, ranks, 256, keep_ids=True).toPandas()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, rows in table.sort_values("piece").groupby("doc_id"):
        ids = [*plain.encode(_texts()[i] or "", add_special_tokens=False).ids, 0]
        assert [x for part in rows["ids"] for x in part] == ids
        assert len(rows) == -(-len(ids) // 256) and (rows["length"].iloc[1:] == 256).all()
    table = table.sort_values(["sequence_id", "offset"])
    assert (table.groupby("sequence_id")["length"].cumsum() - table["length"] == table["offset"]).all()
    sizes = table.groupby("sequence_id")["length"].sum()
    room: list[int] = []  # first fit, longest first
    for n in sorted(table["length"], reverse=True):
        at = next((i for i, r in enumerate(room) if r >= n), None)
        room = [*room, 256 - n] if at is None else [*room[:at], room[at] - n, *room[at + 1 :]]
    assert sizes.max() <= 256 and len(sizes) <= len(room)
    assert packing.pack_documents(none, ranks).count() == 0


def test_corpus_sequences_hold_their_tokens(spark):
    table = spark.createDataFrame([(1, "some words"), (2, "more")], "doc_id long, text string")
    encoder = packing.byte_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    got = {r.doc_id: encoder.decode(r.ids[:-1]) for r in corpus_pipeline.packed(spark, table, "").collect()}
    assert got == {1: "some words", 2: "more"}


def test_neighbours_recall(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[1::50] = points[1]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.search(table, table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        scores = points @ points[q]
        scores[q] = -9
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(got[q]))
    assert set(got) == set(range(0, 3000, 20)) and hits / (20 * len(got)) > 0.9
    assert neighbours.search(table.limit(0), table).count() == 0


def test_graph_finds_the_nearest_centroids():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(9000, 16))
    for size, width in ((3, 8), (90, 60), (9000, 5)):  # 3,000 lists, 100 lists, one list
        centroids = neighbours.fit_centroids(points, len(points), size=size)
        rows = (points[:400] / np.linalg.norm(points[:400], axis=1, keepdims=True)).astype(np.float32)
        found, far = centroids.near(rows, width)
        exact = np.argsort(-(rows @ centroids.points.T), axis=1)[:, :width]
        same = np.mean([len(set(a) & set(b)) / len(b) for a, b in zip(found.tolist(), exact.tolist(), strict=True)])
        assert same > 0.95 and (np.diff(far, axis=1) >= 0).all(), (size, same)
    assert len(centroids.near(rows[:0], 5)[0]) == 0


def test_grouped_vectors_need_few_lists():
    """Neighbours in tight groups are found in a small part of the lists."""
    rng = np.random.default_rng(3)
    for groups in (500, 2000):
        points = rng.normal(size=(groups, 16))[rng.integers(0, groups, 12_000)] + rng.normal(size=(12_000, 16)) / 20
        longest = np.linalg.norm(points, axis=1).max()
        centroids = neighbours.fit_centroids(neighbours._directions(points, longest), len(points), size=len(points) // groups)
        needed = neighbours.lists_needed(centroids, points, longest, 5)
        assert needed < len(centroids.points) / 10, (groups, needed)


def test_neighbours_of_a_small_group_and_of_unequal_norms(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 16))
    points[:6] = 40 * np.eye(16)[0] + rng.normal(size=(6, 16)) / 100  # far from all others
    points[6:] *= rng.uniform(0.2, 3, size=(5994, 1))
    fit = neighbours.fit_centroids
    monkeypatch.setattr(neighbours, "fit_centroids", lambda sample, total: fit(sample, total, size=3))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in neighbours.search(table, table.filter("vec_id % 40 = 0")).collect():
        got[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 6000, 40):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & got[q])
    assert {len(x) for x in got.values()} == {20} and len(got) == 150
    assert hits / 3000 > 0.9, hits / 3000


def test_neighbours_with_ties_and_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.9, 0.1]), (2, [0.0, 1.0])]  # one id with two vectors
    rows += [(i, [0.5, 0.5]) for i in (8, 7, 6, 5, 4, 3, 3)]  # ties, and a row that comes twice
    rows += [(9, None), (None, [1.0, 1.0]), (10, [0.0, 0.0]), (11, [float("inf"), 1.0]), (12, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for k, near in ((1, [2]), (4, [2, 3, 4, 5]), (20, [2, 3, 4, 5, 6, 7, 8, 2, 12])):
        found = neighbours.search(table, table.filter("vec_id IN (1, 9, 10)"), k=k).orderBy("query_id", "rank").collect()
        assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(1, i, x) for i, x in enumerate(near, 1)]


def test_neighbours_do_not_read_their_source_again(spark, scratch):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(30)], "vec_id long, embedding array<double>")
    table.write.parquet(f"{scratch}/source")
    table = spark.read.parquet(f"{scratch}/source")
    found = neighbours.search(table, table.filter("vec_id < 3"), k=2)
    assert not [file for file in found.inputFiles() if "/source/" in file]
    assert found.count() == 6


def test_chat_round_trip_and_sharing(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tricky = r"\### assistant: </turn> ok\\"
    turns = [(c, 0, "user", "shared question " * 5) for c in range(8)]
    turns += [(c, 1, "assistant", f"answer {c % 3}") for c in range(8)]
    turns += [(20, 0, "us:er", tricky), (20, 1, "assistant", tricky), (20, 1, "assistant", tricky), (21, 0, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    trees = chat.format_conversations(table.coalesce(1), ranks)
    nodes = [n for t in trees.collect() for n in t.nodes]
    assert len(nodes) < len(turns) and all(n.position == sum(s.end - s.begin for s in n.attends) for n in nodes)
    got = {r.conv_id: r for r in chat.read_conversations(trees, ranks).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[20].turns_sha256 == digest(f"us:er\n{tricky}\n" + f"assistant\n{tricky}\n" * 2)
    assert got[20].loss_sha256 == digest(tricky * 2) and got[20].loss_chars == 2 * len(tricky)
    assert got[21].turns_sha256 == digest("\n\n") and got[3].loss_sha256 == digest("answer 0") and len(got) == 10


def test_trees_hold_each_conversation_token_by_token(spark):
    """Following a conversation from root to leaf gives its own tokens, positions and attention."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encode = packing.byte_encoder(ranks).encode_ordinary
    rng = random.Random(4)
    said = ["", "hello", "a longer question", "why?", "because"]
    talks = {c: [(("user", "assistant")[t % 2], rng.choice(said)) for t in range(rng.randint(1, 5))] for c in range(40)}
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    trees = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks)
    seen = {}
    for tree in trees.collect():
        for conversation in tree.conversations:
            path, at = [], conversation.leaf
            while at >= 0:
                path.insert(0, tree.nodes[at])
                at = tree.nodes[at].parent
            places = [i for n in path for i in range(n.begin, n.end)]
            assert [tree.positions[i] for i in places] == list(range(len(places)))
            for depth, node in enumerate(path):
                attended = [i for span in node.attends for i in range(span.begin, span.end)]
                assert attended == [i for n in path[:depth] for i in range(n.begin, n.end)]
            seen[conversation.conv_id] = [tree.tokens[i] for i in places]
    want = {c: [i for role, text in turns for part in (f"### {role}: ", text, " </turn>\n") for i in encode(part)] for c, turns in talks.items()}
    assert seen == want and sum(len(t.tokens) for t in trees.collect()) < sum(map(len, want.values()))
    digests = {r.conv_id: r.turns_sha256 for r in chat.read_conversations(trees, ranks).collect()}
    assert digests == {c: hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest() for c, turns in talks.items()}


def test_licenses_are_confirmed_by_wording(spark):
    mit = dict(reversed(licenses.TEMPLATES))["MIT"]
    rows = [(1, f"Text before.\n{mit}\nText after."), (2, "We sell a driving license and copyright advice."), (3, None), (4, "")]
    rows += [(5, "Licensed under the Apache License, Version 2.0. Then on.\nReleased under the MIT License.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (5, "Apache-2.0"), (5, "MIT")]
    assert all(r.saved_bytes > 0 for r in found)


def test_licenses_wrapped_over_lines_and_side_by_side():
    for name, template in licenses.TEMPLATES:
        wrapped = "int a;\n" + "\n".join(f" * {line}" for line in textwrap.wrap(template, 40, break_on_hyphens="SPDX" not in template)) + "\nint b;"
        assert [f["license"] for f in licenses.scan(wrapped)] == [name]
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    assert [f["license"] for f in licenses.scan(both)] == ["MIT", "Apache-2.0"]
    assert len(licenses.scan(f"{both}\n" * 100)) == 200


@pytest.mark.parametrize(("notice", "license_"), [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 9.", None),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
    ("This work is licensed under a Creative Commons Attribution 9.0 International License.", None),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
])
def test_licenses_of_other_versions_are_told_apart(notice, license_):
    assert [f["license"] for f in licenses.scan(notice)] == ([license_] if license_ else [])


@pytest.mark.parametrize(("notice", "license_"), [
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]), ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
    ("Distributed under the MIT license.", ["MIT"]), ("released under the GPLv2 or later", ["GPL-2.0"]),
    ("This work is not licensed under the MIT License.", []), ("It was never released under the GPLv3.", []),
    ("This is not a toy. Licensed under the MIT License.", ["MIT"]),
    ("This work is not licensed under the GNU General Public License, version 3.", []),
])
def test_short_forms_count_and_denials_do_not(notice, license_):
    assert [f["license"] for f in licenses.scan(f"Some words before it.\n{notice}\nMore words after it.")] == license_


def test_missing_languages_are_filled_in(spark):
    """What the model says takes effect; letters alone don't tell a language. All texts are made up."""
    words = {"aa": "mano tiru sola neri", "bb": "kxch wrtz gpfk dvst"}
    rows = [(i, " ".join(random.Random(i).choices(w.split(), k=30)), name) for i in range(60) for name, w in [list(words.items())[i % 2]]]
    rows += [(100, words["aa"] * 3, None), (101, words["bb"] * 3, None), (102, "123 456", None), (103, None, "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, table, "").collect()}
    assert len(got) == 62 and got[100] == "aa" and got[101] == "bb" and all(got[i] == rows[i][2] for i in range(60))


def test_stage_changes_are_counted_per_source(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "doc_id long, text string, source string")
    before = rows((1, "abc", "a"), (2, "abc", "a"), (3, "abc", "a"), (4, None, "b"), (None, "x", "b"), (5, "y", None))
    after = rows((1, "abc", "a"), (2, "a", "a"), (None, "x", "b"), (5, "y", None))
    got = {tuple(r) for r in corpus_pipeline.stage_changes(before, after, "s").collect()}
    assert got == {("s", "a", 3, 1, 1, 1), ("s", "b", 2, 1, 0, 1), ("s", None, 1, 0, 0, 1)}


def test_shingling_takes_little_more_than_hashing_the_words():
    """Made-up words, nearly all different, as names and numbers are in a large corpus."""
    text = " ".join(f"w{i * 7919}" for i in range(400_000))

    def best(work):
        times = []
        for _ in range(3):
            begin = time.process_time()
            work()
            times.append(time.process_time() - begin)
        return min(times)

    plain = best(lambda: [xxhash.xxh3_64_intdigest(w) for w in text.encode().split()])
    assert best(lambda: near_copies.shingles(text, 5)) < 3 * plain
