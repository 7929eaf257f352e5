"""The corpus operators against brute force and exact round trips, on small tables with odd rows."""

from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from swapflow.llm import bpe, exact, licenses, neardup, packing, passages, secrets, sharding, toxicity, vectors
from swapflow.llm.components import components
from swapflow.llm.tokens import tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node bigint, digest string, row string, n int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, a shared passage, blanks, a very long text and made-up credentials."""
    base, passage = words(1, 300), " ".join(words(2, 70))
    near = base.copy()
    near[150] = "changed"
    found = {0: None, 1: "", 2: " \n\t", 3: "one", 4: " ".join(base), 5: "\n".join(base), 6: " ".join(near), 7: " ".join(base) + "  ",
             8: " ".join(words(3, 90)) + " " + passage, 9: passage + " " + " ".join(words(4, 40)), 10: " ".join(words(5, 20_000)), 11: "same same " * 400,
             12: "Password: 'made-up-value' and AKIAMADEUPMADEUP00 end", 13: "é 日本  x <|endoftext|> " * 30, 14: "One"}
    return found | {20 + k: " ".join(words(100 + k, 60)) for k in range(30)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "src", None if t is None else len(t), 7, "d", "r", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_sql(spark, docs):
    table = docs.where("doc_id IS NOT NULL")
    got = {r["doc_id"]: tuple(r) for r in exact.find_copies(table, exact.new_index(spark)).collect()}
    documents = table.toPandas()
    want = duckdb.query_df(documents, "documents", exact.EXACT_COPIES_SQL).fetchall()
    assert got == {r[0]: r for r in want}
    assert got[4][1] == got[5][1] == 7  # the longest original stays


def test_index_remembers_earlier_batches(spark, docs):
    index = exact.new_index(spark)
    first, second = docs.where("doc_id < 5"), docs.where("doc_id >= 5")
    exact.find_copies(first, index).collect()
    later = {r["doc_id"]: r["keep_id"] for r in exact.find_copies(second, index).where("NOT kept").collect()}
    assert later[5] == later[7] == 4


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(50, 60)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 50 for k in [*range(50, 60), 100]}


def shingle_set(text: str | None, size: int = 2) -> set:
    found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


def chain(seed: int) -> dict[int, str]:
    """Texts of which each resembles the next one, but not those further on."""
    now, found = words(seed, 120), {}
    for k in range(8):
        found[1000 + k] = " ".join(now)
        for at in range(6):
            now[k * 12 + at * 2] = f"new{k}x{at}"
    return found


@pytest.mark.parametrize("cell_shingles", [200_000, 300])
def test_near_copies_match_brute_force(spark, texts, cell_shingles):
    texts = texts | chain(9)
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:  # labels spread until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.link(table, cell_shingles=cell_shingles).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_pipeline_keeps_texts_that_differ_in_many_places(spark, data_root):
    base = words(40, 300)
    other = [f"other{k}" if k % 25 == 12 else w for k, w in enumerate(base)]
    one, two = (shingle_set(" ".join(t), 5) for t in (base, other))
    assert 0.64 < len(one & two) / len(one | two) < 0.68
    table = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(other)), (3, " ".join(base[:-1]))], "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, table, data_root).collect()} == {1, 2}


def test_shared_passages(docs):
    found = {(r["doc_id"], r["source_id"]): r for r in passages.repeated_passages(docs).collect()}
    row = found[8, 9]
    assert (row["start"], row["end"], row["source_start"], row["source_end"]) == (90, 160, 0, 70)
    assert {i for pair in found for i in pair} == {4, 5, 6, 7, 8, 9}


def test_passages_with_a_phrase_that_also_stands_earlier(spark):
    passage, lead = words(50, 70), words(51, 60)
    source = lead[:20] + passage[32:40] + lead[20:] + passage
    table = spark.createDataFrame([(1, " ".join(source)), (2, " ".join(words(52, 150) + passage))], "doc_id bigint, text string")
    row = passages.repeated_passages(table).first()
    assert (row["doc_id"], row["start"], row["end"], row["source_start"], row["source_end"]) == (2, 150, 220, 68, 138)


@pytest.mark.parametrize("part_rows", [2000, 2])
def test_passages_whose_sentences_also_stand_in_short_texts(spark, part_rows):
    passage = words(60, 60)
    # Each short text holds 40 words of the passage only.
    short = {100 + k: words(200 + k, 10) + passage[k % 5 * 5:k % 5 * 5 + 40] + words(300 + k, 10) for k in range(20)}
    long = {10 + k: words(70 + k, 100 + k) + passage for k in range(4)}
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in (short | long).items()], "doc_id bigint, text string")
    rows = passages.repeated_passages(table, part_rows=part_rows).collect()
    assert {(r["doc_id"], r["start"], r["end"]) for r in rows} == {(10 + k, 100 + k, 160 + k) for k in range(1, 4)}


def test_every_passage_at_the_threshold_is_found(spark):
    table, want = [], set()
    for k in range(400):
        # Invented passages: one word of 50 differs, seven in the middle of 105, or some at both ends of 50.
        size, changed = [(50, range(20 + k % 10, 21 + k % 10)), (105, range(49, 56)), (50, (0, 1, 48, 49))][k % 3]
        passage = words(5000 + k, size)
        other = ["changed" if x in changed else w for x, w in enumerate(passage)]
        table += [(2 * k, " ".join(words(6000 + k, 30) + passage)), (2 * k + 1, " ".join(other + words(7000 + k, 40)))]
        want.add((2 * k + 1, 2 * k))
    rows = passages.repeated_passages(spark.createDataFrame(table, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["source_id"]) for r in rows} == want


def test_passages_that_resemble_only_a_changed_copy(spark):
    first = words(80, 60)
    second = [*first[:20], "changed", *first[21:]]
    third = [*second[:40], "changed", *second[41:]]
    table = [(k, " ".join(words(81 + k, 10 * k) + t)) for k, t in enumerate((first, second, third), 1)]
    rows = passages.repeated_passages(spark.createDataFrame(table, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["source_id"]) for r in rows} == {(2, 1), (3, 2)}


def mixed_texts(seed: int) -> dict[int, list[str]]:
    """Invented texts from common lines of 5 to 60 words, some repeated within a text or changed in one word."""
    rng, lines = random.Random(seed), [words(seed * 100 + k, 5 + 5 * k % 56) for k in range(30)]
    found = {}
    for k in range(60):
        text = []
        for line in rng.choices(lines, k=rng.randint(1, 4)):
            text += words(rng.randint(0, 10**6), rng.randint(0, 80)) + line * rng.choice((1, 1, 1, 3))
        if text and rng.random() < 0.3:
            text[rng.randrange(len(text))] = "changed"
        found[k] = text
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    texts = mixed_texts(seed)
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id bigint, text string")
    rows = passages.repeated_passages(table, part_rows=7).collect()
    for r in rows:
        one, other = (shingle_set(" ".join(texts[r[i]][r[a]:r[b]]), 5) for i, a, b in
                      (("doc_id", "start", "end"), ("source_id", "source_start", "source_end")))
        assert r["end"] - r["start"] >= 50 and r["doc_id"] != r["source_id"]
        assert len(one & other) / len(one | other) == pytest.approx(r["similarity"]) and r["similarity"] >= 0.8
    runs = {}
    for k, text in texts.items():
        for at in range(len(text) - 49):
            runs.setdefault(tuple(text[at:at + 50]), set()).add(k)
    held = {}
    for r in rows:
        held.setdefault(r["doc_id"], []).append((r["start"], r["end"]))
        held.setdefault(r["source_id"], []).append((r["source_start"], r["source_end"]))
    shared = {k for ids in runs.values() if len(ids) > 1 for k in ids}
    assert shared and shared <= set(held)


def test_windows_are_the_nodes_of_the_cartesian_tree():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    least, want, open_ = 20, set(), [(0, 500)]
    while open_:
        a, b = open_.pop()
        if b - a >= least:
            low = a + int(values[a:b].argmin())
            want.add((low, min(low - a, least - 1), min(b - 1 - low, least - 1)))
            open_ += [(a, low), (low + 1, b)]
    got = passages.compact_windows(values, np.arange(481), least)
    assert set(zip(*(x.tolist() for x in got))) == want


def test_shards_are_even_and_gapless(docs):
    rows = sharding.assign_shards(docs, shards=4).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == docs.count()


def test_shards_gather_a_frequent_text_and_small_groups(spark):
    texts = ["frequent"] * 400 + [f"copied {k}" for k in range(60) for _ in range(4)] + [f"single {k}" for k in range(560)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    held = {}
    for row in sharding.assign_shards(table).collect():
        held.setdefault(texts[row["doc_id"]], set()).add(row["shard"])
    assert len(held["frequent"]) == 3  # of 150 rows each
    assert all(len(held[f"copied {k}"]) == 1 for k in range(60))


def test_toxic_texts_are_found_on_held_out_rows(spark):
    # Invented insults, put into invented texts.
    rng, rows = random.Random(3), []
    for k in range(400):
        text = words(1000 + k, 60)
        if k % 4 == 0:
            for insult in ("vilgon", "vilgar", "snorb", "dretch"):
                text.insert(rng.randrange(len(text)), insult)
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "", 1)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = {r["doc_id"]: r for r in toxicity.score_documents(table, model).collect()}
    assert [i for i in range(300, 400) if scored[i]["predicted"]] == list(range(300, 400, 4))
    assert scored[900]["score"] == scored[901]["score"] < 0.3
    assert toxicity.fit(table, table.where("false").select("doc_id", "toxic")).scores == {}


def test_license_notices(spark):
    notice = "Released under the\nMTI License"  # two letters changed places
    rows = [(0, "See the MIT license; the mit-license."), (1, "x " * 50 + notice), (2, None), (3, "mit"), (4, "licensed under a creativ commons attribution")]
    found = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(p["label"], p["first"]) for p in found[0]["phrases"]] == [("mit", 2), ("mit", 5)]
    assert [(p["label"], p["first"], p["end"]) for p in found[1]["notices"]] == [("mit", 50, 55)]
    assert (found[2]["n_words"], found[3]["phrases"], found[3]["notices"]) == (0, [], [])
    assert found[4]["notices"][0]["label"] == "cc" and found[4]["notices"][0]["errors"] == 1


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    values = rng.standard_normal((300, 16)).astype(np.float32)
    values[50:90] = values[0]  # ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [1.0, None] * 8), (1400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = vectors.nearest(table, F.col("vec_id") % 100 == 0, rows_per_cell=70, queries_per_cell=2).orderBy("query_id", "rank").collect()
    for query in (0, 100, 200):
        distance = np.sqrt(((values.astype(float) - values[query].astype(float)) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(300), distance)) if k != query][:10]
        assert [r["vec_id"] for r in got if r["query_id"] == query] == best
    assert len(got) == 30
    assert vectors.nearest(table.where("false"), F.lit(True)).count() == 0


def test_tokens_equal_the_library_and_decode_to_the_text(docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs.where("doc_id IS NOT NULL"), path), path).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_secrets_are_found_once_and_masked(spark, docs):
    ledger = secrets.new_ledger(spark)
    first = {r["doc_id"]: r["findings"] for r in secrets.scan(docs, ledger).collect()}
    held = ledger.read().count()
    again = {r["doc_id"]: r["findings"] for r in secrets.scan(docs, ledger).collect()}
    assert first == again and ledger.read().count() == held  # nothing is scanned twice
    assert [(x["kind"], x["start"], x["end"]) for x in first[12]] == [("assign", 0, 24), ("access", 30, 48)]
    masked = secrets.redact(docs, ledger)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("doc_id = 12").first()["text"] == "[secret]' and [secret] end"


def test_packing_holds_every_token_once(docs, texts):
    path = tokenizer_path("word_bpe_49k.json")
    library, pieces = Tokenizer.from_file(path), packing.pack(docs.where("doc_id IS NOT NULL"), path).collect()
    for doc_id, text in texts.items():
        own = sorted((r["start"], r["length"]) for r in pieces if r["doc_id"] == doc_id)
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) == len(library.encode(text or "", add_special_tokens=False).ids) + 1
    for sequence in {r["sequence_id"] for r in pieces}:
        own = sorted((r["offset"], r["length"]) for r in pieces if r["sequence_id"] == sequence)
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048


def test_empty_tables(spark, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    for result in (exact.find_copies(empty, exact.new_index(spark)), neardup.link(empty), passages.repeated_passages(empty), sharding.assign_shards(empty),
                   licenses.scan(empty), bpe.encode(empty, path), secrets.scan(empty, secrets.new_ledger(spark)), packing.pack(empty, path)):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, data_root):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, data_root)
        kept = kept.persist()
        assert kept.columns == docs.columns, name
        assert kept.count() <= before.count()
    ids = {r["doc_id"] for r in kept.collect()}
    assert {8, 9, 10, 12} <= ids and len(ids & {4, 5, 6, 7}) == 1
    assert corpus_pipeline.STAGES[-1][1](spark, kept, data_root).count() >= kept.count()
