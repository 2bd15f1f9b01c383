"""Text operators against brute force, exact round trips and odd rows. All texts are made up."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from canopia.llm import byte_bpe, decontamination, near_duplicates, quality, sentence_spans, toxicity
from canopia.llm.words import ALNUM, split, word_hashes

DOC = "doc_id long, text string, lang string, source string, spans string, items string, ids string, n_removed string"
WORDS = "river stone cloud amber violet copper meadow lantern harbor willow ember frost cedar marble quartz".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
    return " ".join(w + ("." if k % 7 == 6 else "") for k, w in enumerate(words))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", "x", "y", "z", "w") for i, t in rows], DOC)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows and columns named like those that operators add."""
    rows = [(1, None), (2, ""), (3, " \n"), (4, prose(1, 30_000)), (5, "a" * 20_000), (6, prose(2, 60)), (6, prose(2, 60))]
    return docs(spark, [*rows, (None, prose(2, 60)), (7, "."), (8, "日本語。テキスト！"), (9, prose(3, 5))])


def test_words_match_the_pattern():
    texts = [None, "", "Éa-B 12", "x" * 300_000, "tail ", "日本 ab"]
    words = split(pa.array(texts), ALNUM)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower)) for t in texts]
    assert np.diff(words.bounds).tolist() == [len(w) for w in want]
    flat = [w for own in want for w in own]
    assert [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)] == flat
    assert len(set(word_hashes(words).tolist())) == len(set(flat))


def test_bpe_equals_tiktoken_and_decodes(spark, odd):
    with open(byte_bpe.default_rank_file(), "rb") as f:
        ranks = byte_bpe.Codec(f.read()).ranks
    want = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    mixed = [(100 + k, "".join(rng.choice("abeths '\n éß你🎉0.9") for _ in range(rng.randint(1, 900)))) for k in range(60)]
    spaces = [(200 + k, t) for k, t in enumerate(["a  b", "a   b", "x\n  y", " \n y  ", "a  b  c ", "<|endoftext|>"])]
    table = odd.union(docs(spark, mixed + spaces))
    rows = byte_bpe.decode(byte_bpe.encode(table)).collect()
    assert len(rows) == table.count()
    for row in rows:
        assert row.ids == want.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode("utf-8")


def test_bpe_holds_few_words_at_a_time_and_none_after_a_task():
    with open(byte_bpe.default_rank_file(), "rb") as f:
        codec = byte_bpe.Codec(f.read())
    texts = [" ".join(f"w{k}x{i}" for i in range(1000)) for k in range(400)]  # every word is there once
    held, ids = [], []
    for part in byte_bpe.encode_batches(codec, iter([pa.record_batch({"text": texts})]), "text"):
        held.append(len(codec.words))
        ids += part.column("ids").to_pylist()
    assert max(held) < 300_000
    assert not codec.words and not codec.known
    assert ids == [codec.encode([text])[0].tolist() for text in texts]


def test_contamination_equals_brute_force(spark, odd):
    passage = prose(9, 40).replace(".", "")
    items = [("a", passage), ("b", "Short one"), ("b", "short ONE!"), (None, prose(10, 12)), ("c", None), ("d", " ")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    own = docs(spark, [(20, f"x {' '.join(passage.split()[5:17])} y"), (21, f"{passage} {passage}"), (22, "a short one."), (23, prose(10, 12))])
    rows = decontamination.find_spans(odd.union(own), bench).collect()

    def words(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())

    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    for row in rows:
        w, hit, found = words(row.text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        assert {x for s in row.spans for x in range(s["first"], s["last"])} == hit
        assert row["items"] == sorted(found - {None}) and row.n_words == len(w)
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(decontamination.find_spans(own, bench)).collect()}
    assert cut[20] == "x  y" and cut[22] == "a ."


@pytest.mark.parametrize("most_common", [1, 1000])
def test_repeated_passages_go_from_all_but_the_first(spark, odd, monkeypatch, most_common):
    """Few passages are common enough for the broadcast table with 1, and all of them with 1000."""
    monkeypatch.setattr(sentence_spans, "MOST_COMMON", most_common)
    passage = prose(30, 70)
    own = [(30, f"{prose(31, 21)} {passage} {prose(32, 21)}"), (31, passage), (32, f"{prose(33, 21)} {passage.upper()}"), (33, prose(34, 80))]
    rows = {r.doc_id: r for r in sentence_spans.remove_repeats(docs(spark, own)).collect()}
    assert rows[30].n_removed == rows[33].n_removed == 0 and rows[31].text == ""
    assert rows[32].text.strip() == prose(33, 21)
    assert sentence_spans.remove_repeats(odd).count() == odd.count()


def test_passages_without_whole_sentences_go(spark):
    passage, plain = prose(40, 60).replace(".", ""), prose(41, 200).replace(".", "")
    within = f"{prose(42, 30)} {passage} {prose(43, 30)}"
    own = [(40, f"{prose(44, 30)} {passage} {prose(45, 30)}"), (41, within), (42, plain), (43, plain), (44, prose(46, 80))]
    rows = {r.doc_id: r for r in sentence_spans.remove_repeats(docs(spark, own)).collect()}
    assert rows[40].n_removed == rows[42].n_removed == rows[44].n_removed == 0
    assert rows[43].text == ""
    gone = set(within.split()) - set(rows[41].text.split())
    assert gone <= set(passage.split()) and rows[41].n_removed > len(passage) / 4


def test_near_duplicates_equal_brute_force(spark, odd):
    rng, rows = random.Random(6), []
    for base in range(12):
        words = prose(base + 50, 80).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            rows.append((len(rows) + 100, " ".join(copy)))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs(spark, rows), size=2).collect()}
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (i == group[i]) for i, r in got.items())
    assert near_duplicates.near_duplicates(odd).count() == odd.count()


def test_leftovers_of_a_large_group_are_compared_in_blocks(spark):
    sets = {k: np.arange(k // 4 * 50, k // 4 * 50 + 100, dtype=np.uint32) for k in range(40)}
    table = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in sets.items()], "doc_id long, members binary")
    labelled = table.select(F.lit(0).cast("long").alias("pivot"), "doc_id", F.col("doc_id").alias("component"))
    found = near_duplicates.linked_in_groups(labelled, table, 80, block=8).collect()
    want = {(a, b) for a in range(1, 40) for b in range(1, 40) if a != b and a // 4 == b // 4}
    assert {(r.a, r.b) for r in found} == want


def test_labels_are_learnt(spark, odd):
    good = [(k, prose(k, 60)) for k in range(200, 320)]
    bad = [(k, prose(k, 60).upper().replace(" ", "!! ")) for k in range(320, 380)]
    rude = [(k, f"{prose(k, 30)} grumblefix{WORDS[k % 15]} {prose(k + 1, 30)}") for k in range(400, 460)]
    table = docs(spark, good + bad + rude)
    labels = spark.createDataFrame(
        [(i, int(i < 320 or i >= 400), int(i >= 400)) for i, _ in good + bad + rude if i % 5], "doc_id long, quality int, toxic int"
    )
    judged = {r.doc_id: r.quality_score for r in quality.judge(table.union(odd), labels).collect()}
    assert all((judged[i] > 0.5) == (i < 320 or i >= 400) for i, _ in good + bad + rude)
    scores = {r.doc_id: r.score for r in toxicity.score(table.union(odd), labels).collect()}
    wrong = [i for i, _ in good + rude if i % 5 == 0 and (scores[i] > 0.5) != (i >= 400)]
    assert len(wrong) <= 2
    assert all(0 <= s <= 1 for s in scores.values())


@pytest.mark.parametrize("most_common", [1 << 20, 20])
def test_all_labelled_documents_teach_toxic_words(spark, monkeypatch, most_common):
    monkeypatch.setattr(toxicity, "MOST_COMMON", most_common)
    # made-up insults, each in five documents only
    insults = ["".join(random.Random(k).choices("zgxkvqwjpfy", k=9)) for k in range(48)]
    rude = [(1000 + i, f"{prose(i, 20)} {insults[i % 48]}") for i in range(240)]
    table = docs(spark, [(i, prose(i, 20)) for i in range(400)] + rude)
    labels = table.where("doc_id % 5 > 0").select("doc_id", (F.col("doc_id") >= 1000).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, labels, sample_rows=24).collect()}
    assert len(scores) == 640
    assert all((score > 0.5) == (i >= 1000) for i, score in scores.items())


def test_toxic_words_of_ordinary_parts(spark):
    # made-up words: only their combination of parts tells the toxic ones from the others
    draw = random.Random(9)
    made = ["".join(parts) for parts in itertools.product("lor an bek tis umo ver dal".split(), repeat=3)]
    draw.shuffle(made)
    rude, usual = made[:10], made[10:]
    rows = [(i, " ".join(draw.choices(usual, k=30) + draw.choices(rude, k=int(i % 4 == 0)))) for i in range(800)]
    table = docs(spark, rows)
    labels = table.where("doc_id % 5 > 0").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, labels).collect()}
    held_out = [i for i in scores if i % 5 == 0]
    assert sum((scores[i] > 0.5) == (i % 4 == 0) for i in held_out) >= 0.95 * len(held_out)


def test_empty_tables(spark):
    none = docs(spark, [(1, "x")]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id string, text string")
    for result in (
        byte_bpe.decode(byte_bpe.encode(none)),
        decontamination.remove_spans(decontamination.find_spans(none, bench)),
        sentence_spans.remove_repeats(none),
        near_duplicates.near_duplicates(none),
        quality.judge(none, labels),
        toxicity.score(none, labels),
    ):
        assert result.count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, table = table.count(), stage(spark, table, folder).checkpoint()
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 0 < table.count() <= before
    assert corpus_pipeline.tokenize(spark, table, folder).count() == table.count()
