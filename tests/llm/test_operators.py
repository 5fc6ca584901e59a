"""The training-data operators against brute force, exact round trips and held-out labels,
on small rows that the tests make up."""

import base64
import hashlib
import random
import time
import tracemalloc
import zlib
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from ledgerflow.llm import (decontaminate, licenses, packing, passages, quotes, simhash, tokens, toxicity,
                            vectors, warc)
from ledgerflow.llm.common import connected_components, words_of
from ledgerflow.session import new_work_dir

DOCS = "doc_id long, text string, source string"


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies, near copies, a shared passage, a very long one, NULLs and empty texts."""
    rng = random.Random(4)
    base, shared = prose(rng, 120), prose(rng, 60)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, base, near, prose(rng, 40) + " " + shared + " " + prose(rng, 40), shared + ". " + prose(rng, 90),
             None, "", " \n ", "One", prose(rng, 9000), prose(rng, 49), shared.upper()]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, base, "s"), (1, base, None)]
    return spark.createDataFrame(rows, DOCS)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_close_fingerprints_are_all_linked(spark):
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 60, np.uint64)
    flips = prints[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (60, 4)).astype(np.uint64))
    every = np.unique(np.concatenate([prints, flips.ravel()]))
    frame = spark.createDataFrame([(int(x),) for x in every.view(np.int64)], "fp long")
    for part_rows in (2048, 3):
        got = connected_components(simhash.fingerprint_links(frame, 4, part_rows)).collect()
        group = {r.node: r.component for r in got}
        close = np.bitwise_count(every[:, None] ^ every[None, :]) <= 4
        for i, j in zip(*np.nonzero(np.triu(close, 1))):
            assert group[int(every.view(np.int64)[i])] == group[int(every.view(np.int64)[j])]


def test_simhash_groups(documents):
    got = rows_of(simhash.near_duplicate_documents(documents))
    assert len(got) == documents.count()
    group = {r["doc_id"]: r["component_id"] for r in got}
    assert group[0] == group[1] == group[2] == group[None] == 0
    assert group[5] == group[6] == group[7] == 5 and group[9] == 9
    assert {r["fingerprint"] for r in got if r["doc_id"] == 5} == {"0" * 16}
    left = [r["doc_id"] for r in rows_of(simhash.without_near_duplicates(documents))]
    assert left.count(0) == 1 and 1 not in left and 6 not in left and None in left


def test_benchmark_search_equals_brute_force(spark, documents):
    texts = {r.doc_id: r.text for r in documents.where("doc_id is not null").collect()}
    words = texts[9].split()
    items = [(1, " ".join(words[5:30])), (2, "one"), (2, "one"), (3, None), (4, "..."), (None, " ".join(words[40:52])),
             (10, " ".join(words[20:29]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            patterns.setdefault(tuple(w[i:i + 10]), set()).add(item)
    for slice_bytes in (10**6, 50):
        got = {r["doc_id"]: r["benchmark_hits"] for r in rows_of(
            decontaminate.with_benchmark_hits(documents, benchmark, slice_bytes=slice_bytes))}
        for doc, text in texts.items():
            w, hit, found = words_of(text), set(), set()
            for p, ids in patterns.items():
                for i in range(len(w) - len(p) + 1):
                    if tuple(w[i:i + len(p)]) == p:
                        hit |= set(range(i, i + len(p)))
                        found |= ids
            names = sorted(str(i) for i in found if i is not None)
            assert tuple(got[doc]) == (len(w), len(hit), len(names),
                                       hashlib.sha256(",".join(names).encode()).hexdigest())
    kept = decontaminate.without_contamination(documents, benchmark)
    assert kept.columns == documents.columns and {8, 9}.isdisjoint(r["doc_id"] for r in rows_of(kept))


def test_token_ids_equal_the_tokenizers_library():
    path, rng = tokens.default_tokenizer(), random.Random(1)
    encoder, library = tokens.Encoder(path), Tokenizer.from_file(path)
    parts = [" ", " ", "\n", "\t", "a", "B", "é", "1", "²", "'s", ".", "<|endoftext|>", "\r\n", "\x1c", "\xa0", "漢", "😀"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text).tolist() == ids
        assert [i for u in encoder.units(text) for i in encoder.ids(u).tolist()] == ids


def test_token_counts_do_not_depend_on_chunks(documents):
    encoder = tokens.Encoder(tokens.default_tokenizer())
    for chunk, overlap in ((tokens.CHUNK_CHARS, tokens.OVERLAP_CHARS), (200, 2)):
        got = rows_of(tokens.with_token_counts(documents, tokens.default_tokenizer(), chunk, overlap))
        assert len(got) == documents.count()
        assert all(r["n_tokens"] == len(encoder.ids(r["text"])) for r in got)


def test_packing_places_every_token_once(documents):
    got = rows_of(packing.pack_documents(documents, tokens.default_tokenizer(), 256))
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in got)
    end = {}
    for sequence, offset, length in places:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= 256 and len(end) <= -(-sum(end.values()) // 256) + 1
    ids = [*tokens.Encoder(tokens.default_tokenizer()).ids(documents.where("doc_id = 9").first().text).tolist(), 0]
    pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == 9)
    assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 256 for p in pieces[1:])
    assert all(zlib.crc32(np.array(ids[s:s + n], "<u4").tobytes()) == c for _, s, n, c in pieces)


def test_fullest_combination_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 20): rng.randint(1, 3) for _ in range(4)}
        room, sums = rng.randint(1, 60), {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = packing.fullest(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_toxicity_on_held_out_documents(spark):
    """The insults are made up for this test; they begin words with random endings."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        words = prose(rng, 60).split()
        if i % 3 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zorkel", "quimpf", "vlextu"]) + prose(rng, 1))
        rows.append((" ".join(words), int(i % 3 == 0)))
    labelled = spark.createDataFrame(rows[:600], "text string, toxic int")
    fresh = spark.createDataFrame([*rows[600:], (None, 0), ("", 0)], "text string, label int")
    got = rows_of(toxicity.with_toxicity(fresh, labelled))
    assert np.mean([(r["toxicity"] >= toxicity.TOXIC_SCORE) == bool(r["label"]) for r in got]) > 0.97
    assert all(0 <= r["toxicity"] <= 1 for r in got)
    assert rows_of(toxicity.with_toxicity(fresh, labelled.limit(0)))[0]["toxicity"] == 0


def test_license_notices(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 30 + i) + "\n" + text + "\n" + prose(rng, 25)) for i, text in enumerate(licenses.NOTICES.values())]
    got = rows_of(licenses.with_license_notices(spark.createDataFrame([*rows, (99, None), (98, "")], "id long, text string")))
    found = {r["id"]: {n["license"] for n in r["notices"]} for r in got}
    assert all(name in found[i] for i, name in enumerate(licenses.NOTICES)) and found[99] == found[98] == set()


def test_license_texts_with_small_edits(spark):
    """Standard texts and headers with words changed by the test, each between made-up prose."""
    rng, rows, names = random.Random(7), [], []
    for name, text in licenses.standard_templates():
        words = text.split()
        if len(words) > 60:
            for i in range(30, len(words), 60):
                # A version number stays, for it tells licenses apart.
                words[i] = words[i] if words[i][0].isdigit() else "edited"
            names.append(name)
            rows.append((len(rows), prose(rng, 50) + "\n" + " ".join(words) + "\n" + prose(rng, 300)))
    got = rows_of(licenses.with_license_notices(spark.createDataFrame(rows, "id long, text string")))
    assert {r["id"]: {n["license"] for n in r["notices"]} for r in got} == {i: {n} for i, n in enumerate(names)}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= set(names)


def test_compact_windows_equal_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(200):
        h, width = rng.permutation(np.arange(1, rng.integers(5, 60))).astype(np.uint64), int(rng.integers(2, 9))
        h[rng.integers(0, len(h))] = 0
        want = set()
        for c in np.flatnonzero(h):
            lo = c - next((k for k in range(c + 1) if h[c - k] < h[c]), c + 1) + 1
            hi = c + next((k for k in range(len(h) - c) if h[c + k] < h[c]), len(h) - c) - 1
            if hi - lo + 1 >= width:
                want.add((int(lo), int(c), int(hi)))
        assert set(passages.compact_windows(h, width)) == want


def test_repeated_passages_stay_once(documents):
    found = {(r["doc_id"], r["source_doc_id"]) for r in rows_of(passages.repeated_passages(documents))}
    assert {d for d, _ in found} == {1, 2, 4, 11}
    left = {r["doc_id"]: r for r in rows_of(passages.without_repeated_passages(documents.where("doc_id <> 1")))}
    texts = {r.doc_id: r.text for r in documents.collect()}
    shared = " ".join(texts[3].split()[40:100])
    assert shared in left[3]["text"] and shared not in left[4]["text"] and 11 not in left
    assert left[9]["text"] == texts[9] and left[5]["text"] is None


def test_archives_survive_record_starts_in_payloads(spark):
    """Payloads made up to look like records."""
    fake = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde"
    twice = "x\r\n\r\n" + warc.MAGIC + "\r\n\r\n" + warc.MAGIC + warc.MAGIC
    html = ["<p>a</p>", "", None, twice, warc.MAGIC * 2, twice + twice, "last", "x" + fake + "tail", "x" + fake + "tail", "é\r\n\r\nb", "WARC/1.1\r\nq", fake + fake]
    url = "http://a\nWARC-Refers-To: <urn:page:7>"
    pages = spark.createDataFrame([(i, url, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = new_work_dir(spark, "archives")
    warc.write_archives(pages.coalesce(2), path)
    got = {int(r["record_id"]): r for r in rows_of(warc.read_archives(spark, path))}
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        payload, original = (h or "").encode(), last[h or ""]
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i]["refers_to"] == (None if i == original else str(original))


def test_archives_have_the_required_headers_and_damage_is_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "u", "x")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/whole", datetime(2024, 5, 6, 7, 8, 9))
    data = next((tmp_path / "whole").glob("part-*")).read_bytes()
    records = data.split(warc.MAGIC.encode())[1:]
    assert len(records) == 3 and all(b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in r for r in records)
    assert [b"WARC-Profile: " in r for r in records] == [b"WARC-Type: revisit" in r for r in records]
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc").write_bytes(data.replace(b"same", b"sam"))
    with pytest.raises(ValueError, match="records end at byte"):
        warc.read_archives(spark, f"{tmp_path}/cut")


def test_very_long_runs_of_one_character(spark):
    library = Tokenizer.from_file(tokens.default_tokenizer())
    texts = [" " * 1_000_000 + "x", "a" * 1_000_000, "x" + "\n" * 20_000, "word " * 30_000 + " " * 500_000 + "end"]
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in tokens.with_token_counts(rows, tokens.default_tokenizer()).collect()} == want
    packed = packing.pack_documents(rows, tokens.default_tokenizer()).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in packed} == {i: n + 1 for i, n in want.items()}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    m = rng.normal(size=(400, 16))
    m[100:160] = m[0] + rng.normal(size=(60, 16)) * 0.1
    m[200:220] = m[1]
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None]), (905, [1.0, 2.0])]
    got = {r["vec_id"]: r for r in rows_of(vectors.near_duplicate_vectors(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")))}
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = np.array([got[i]["n_links"] for i in range(400)])
    assert (links <= close.sum(1) - 1).all() and links.sum() >= 0.98 * (close.sum() - 400)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert all(got[i]["component_id"] == 1 for i in range(200, 220))


def test_graphs_are_stored_whole_and_serve_several_blocks(spark):
    m = np.random.default_rng(4).normal(size=(700, 16))
    m[350:] = m[:350] * 2 + 0.001
    for part in (m, m[:40], m[:1]):
        built = vectors.SmallWorld(part)
        restored = vectors.SmallWorld(part, built.links())
        assert len(built.layers) == len(restored.layers)
        assert all(np.array_equal(a, b) for x, y in zip(built.layers, restored.layers) for a, b in zip(x, y))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    got = vectors.near_duplicate_vectors(frame, shard_rows=80).collect()
    assert np.mean([r.component_id == r.vec_id % 350 and r.n_links == 1 for r in got]) >= 0.98


def test_rare_links_widen_narrow_beams():
    """Ten pairs among 3000 vectors, in a graph made to find only the query itself with narrow beams."""
    m = np.random.default_rng(3).normal(size=(3000, 32))
    m[10:20] = m[:10] + 0.01
    m /= np.linalg.norm(m, axis=1, keepdims=True)

    class Narrow:
        vectors = m.astype(np.float32)

        def search(self, queries, beam):
            sims = queries.astype(np.float32) @ self.vectors.T
            nodes = np.argsort(-sims, axis=1)[:, :beam]
            sims = np.take_along_axis(sims, nodes, 1)
            if beam < 2 * vectors.BEAM:
                sims[:, 1:] = -1
            return nodes, sims

    q, k = vectors.linked_nodes(Narrow(), m, 0.95, np.arange(3000))
    assert {(a, b) for a, b in zip(q.tolist(), k.tolist()) if a < b} == {(i, i + 10) for i in range(10)}


def test_memory_of_a_graph_grows_with_its_vectors():
    """Neither finding neighbours nor linking a group of near copies holds something for every pair."""
    rng = np.random.default_rng(6)
    m = rng.normal(size=(5000, 8))
    m[:3000] = m[0] + rng.normal(size=(3000, 8)) * 0.01
    tracemalloc.start()
    vectors._nearest(m.astype(np.float32), 12)
    assert tracemalloc.get_traced_memory()[1] < 120e6
    frame = pd.DataFrame({"id": np.arange(5000), "copies": 1, "vector": list(m)})
    graph = vectors._build_shard(frame)
    tracemalloc.reset_peak()
    found = vectors._search_shard(0.95)(pd.concat([graph.assign(query=False), frame.assign(links=None, query=True)], ignore_index=True))
    assert tracemalloc.get_traced_memory()[1] < 600e6
    tracemalloc.stop()
    assert (found.groupby("id")["links"].sum()[:3000] >= 2999).all() and (found.groupby("id")["root"].min()[:3000] == 0).all()


def test_quotes_link_to_what_they_answer(spark):
    """A conversation made up for this test."""
    rows = [(1, 0, "Hello there.\nHow are you?"), (1, 1, "> Hello there.\n> How are you?\nFine"),
            (1, 2, "> > Hello there.\n> > How are you?\n> fine!\nGood"), (1, 3, None), (2, 0, "> Fine\nno"), (None, 1, "> Fine")]
    rows += [(3, i, (f"> say {i - 1}\n" if i else "") + f"say {i}") for i in range(40)]
    got = {(r["conv_id"], r["turn"]): r for r in rows_of(quotes.link_quotes(
        spark.createDataFrame(rows, "conv_id long, turn int, text string").withColumn("role", F.lit("user"))))}
    assert len(got) == len(rows)
    assert (got[1, 1]["reply_to"], got[1, 2]["reply_to"], got[2, 0]["reply_to"]) == (0, 1, None)
    assert got[1, 2]["text"] == "Good" and got[1, 2]["n_quotes"] == 2 and got[1, 3]["thread"] == 3
    assert all(got[3, i]["depth"] == i and got[3, i]["thread"] == 0 for i in range(40))


def test_partial_interleaved_and_nested_quotes_link(spark):
    """A conversation made up for this test."""
    rows = [(0, "First point.\nIt is long.\n\nSecond point."), (1, "> Second point.\nAgreed"),
            (2, "On Monday they wrote:\n> First point.\n> It is long.\nTrue\n> Second point.\nFalse"),
            (3, "> On Monday they wrote:\n> > First point.\n> > It is long.\n> True\nWhy?"),
            (4, "> never said here\n> > Agreed\nHm"), (5, "> It is long.\nShort"), (900, "> Why?\nSo"), (901, "> Second point.\nLate")]
    got = {r["turn"]: r["reply_to"] for r in rows_of(quotes.link_quotes(
        spark.createDataFrame(rows, "turn int, text string").select(F.lit(1).alias("conv_id"), "turn", F.lit("user").alias("role"), "text")))}
    assert got == {0: None, 1: 0, 2: 0, 3: 2, 4: 1, 5: 0, 900: 3, 901: 0}


def test_messages_of_very_many_lines(spark):
    """A conversation made up for this test."""
    said = "\n".join(f"line {i}" if i % 3 else f"> old {i}" for i in range(100_000))
    rows = [(1, 0, said), (1, 1, "\n".join("> " + line for line in said.split("\n")) + "\nfine"), (1, 2, "> line 77777\nyes")]
    start = time.monotonic()
    got = {r.turn: r.reply_to for r in quotes.link_quotes(spark.createDataFrame(
        rows, "conv_id long, turn int, text string").withColumn("role", F.lit("user"))).collect()}
    assert got == {0: None, 1: 0, 2: 0} and time.monotonic() - start < 120


def test_common_lines_do_not_hide_passages(spark):
    """The first document has a line of 40 words.  Pairs of others share passages that contain it."""
    rng, docs = random.Random(8), []
    common = prose(rng, 40)
    docs.append(prose(rng, 60) + " " + common + " " + prose(rng, 60))
    for _ in range(40):
        passage = " ".join([prose(rng, 7), common, prose(rng, 8)])
        docs += [prose(rng, 70) + " " + passage + " " + prose(rng, 30), prose(rng, 20) + " " + passage + " " + prose(rng, 90)]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(4)
    got = {(r["doc_id"], r["source_doc_id"]): r for r in rows_of(passages.repeated_passages(frame))}
    assert set(got) == {(i, i - 1) for i in range(2, 81, 2)}
    assert all((r["start_word"], r["end_word"]) == (20, 75) for r in got.values())


def test_stages_keep_columns_of_any_name(spark):
    """Documents with columns that have the stages' own names come back as they were."""
    rng = random.Random(9)
    names = ["benchmark_hits", "searched_row", "ranges", "passage_doc", "cut_text", "cut_source", "Toxicity", "evidence", "fp",
             "component_id", "fingerprint", "n_tokens", "words", "row", "key", "item_id", "quality"]
    shared = prose(rng, 60)
    rows = [(i, prose(rng, 80) + (" " + shared if i < 2 else ""), *[f"{n} {i}" for n in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(12)], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([(1, rows[3][1]), (2, "x y z")], "item_id long, text string")
    texts = {r[0]: r[1] for r in rows}
    for got, lost in ((toxicity.without_toxic(docs, labels), None), (simhash.without_near_duplicates(docs), set()),
                      (passages.without_repeated_passages(docs), set()), (decontaminate.without_contamination(docs, benchmark), {3})):
        assert got.columns == docs.columns
        kept = got.collect()
        assert lost is None or {r.doc_id for r in kept} == set(texts) - lost
        assert all(tuple(r)[2:] == rows[r.doc_id][2:] for r in kept)
        assert all(r.text == texts[r.doc_id] for r in kept if r.doc_id != 1)
    sliced = decontaminate.with_benchmark_hits(docs, benchmark, slice_bytes=50)
    assert set(sliced.columns) == set(docs.columns) and sliced.where("benchmark_hits.n_hit > 0").count() == 1
    counted = tokens.with_token_counts(docs, tokens.default_tokenizer(), 200, 20)
    assert set(counted.columns) == set(docs.columns) and counted.where("n_tokens > 10").count() == 12


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert simhash.near_duplicate_documents(none).count() == 0
    assert passages.without_repeated_passages(none).count() == 0
    assert packing.pack_documents(none, tokens.default_tokenizer()).count() == 0
    assert tokens.with_token_counts(none, tokens.default_tokenizer()).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert toxicity.with_toxicity(none, none.select("text", F.lit(1).alias("toxic"))).count() == 0
    assert licenses.with_license_notices(none).count() == 0
    assert quotes.link_quotes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    pages, path = spark.createDataFrame([], "page_id long, url string, html string"), new_work_dir(spark, "archives")
    warc.write_archives(pages, path)
    assert warc.read_archives(spark, path).count() == 0
    assert decontaminate.without_contamination(documents, spark.createDataFrame(
        [], "item_id long, text string")).count() == documents.count()
