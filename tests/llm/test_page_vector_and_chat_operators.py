"""Archives, page text, vector search and chat repair on small made-up inputs."""

from __future__ import annotations

import gzip
import itertools
import random

import numpy as np
import pytest

from canopia.llm import chat_roles, site_text, vector_graph, warc

PAGE = "page_id long, url string, html string"


def test_archives_round_trip_and_refer(spark, tmp_path):
    same = "<p>" + "é" * 100
    rows = [(3, "http://a/\r\nx", same), (1, None, same), (2, "u", ""), (4, "u", None), (5, "u", "small"), (6, "u", "small"), (7, "u", "z" * 300_000)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, PAGE), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows) and all(r.gap is None for r in found.values())
    for page, _, html in rows:
        r = found[f"<urn:page:{page}>"]
        assert r.record_type == ("revisit" if page == 3 else "response")
        assert bytes(r.payload) == (b"" if page == 3 else (html or "").encode())
    assert found["<urn:page:3>"].headers["WARC-Refers-To"] == "<urn:page:1>"


@pytest.mark.parametrize("packed", [False, True])
def test_damage_costs_only_the_record_it_hits(packed):
    raw = [warc.record("resource", {"WARC-Record-ID": str(k)}, f"block {k} WARC/1.1 ".encode() * 50) for k in range(5)]
    raw = [gzip.compress(r) for r in raw] if packed else raw
    data = bytearray(b"junk" + b"".join(raw))
    data[4 + len(raw[0]) + len(raw[1]) + len(raw[2]) // 2] ^= 255
    parts = list(warc.salvage(bytes(data[:-3])))
    # The last record lacks its end, while a cut-off member only lacks its checksum: all of its record is there.
    assert [p["headers"]["WARC-Record-ID"] for p in parts if "gap" not in p] == ["0", "1", "3", *(["4"] if packed else [])]
    assert sum(p["length"] for p in parts) == len(data) - 3
    assert [p["offset"] for p in parts if "gap" in p][0] == 0


def test_records_within_a_damaged_member_are_saved():
    """The archive is made up and damaged on purpose."""
    raw = [warc.record("resource", {"WARC-Record-ID": str(k)}, random.Random(k).randbytes(3000)) for k in range(5)]
    bad = raw[2][:1000] + b"?" + raw[2][1001:]
    other = gzip.compress(warc.record("resource", {"WARC-Record-ID": "next"}, b"x"))

    def read(data):
        parts = list(warc.salvage(data))
        return [p["headers"]["WARC-Record-ID"] for p in parts if "gap" not in p], [p for p in parts if "gap" in p]

    ids, gaps = read(gzip.compress(b"".join([*raw[:2], bad, *raw[3:]])) + other)
    assert ids == ["0", "1", "3", "4", "next"] and len(gaps) == 1
    member = gzip.compress(b"".join(raw))
    ids, gaps = read(member[:-20])
    assert ids == ["0", "1", "2", "3"] and gaps[-1]["length"] == len(member) - 20
    hurt = bytearray(member)
    hurt[len(member) // 2] ^= 255
    ids, gaps = read(bytes(hurt) + other)
    assert ids[:2] == ["0", "1"] and ids[-1] == "next" and gaps[-1]["length"] == len(member)


def test_main_text():
    html = """<header>Site</header><nav><li>Menu</nav><article><header><h1>A &amp; B</h1></header><p><b>one
      two<br>three<p>four<aside>no</aside><script>x="</p>"</script><div class="share-box">no</div>
      <div class=comments><article>no</article></div></article><p>outside"""
    assert site_text.Page(html).main_text(set()) == "A & B\none two three\nfour"
    assert site_text.Page("a<p>b</b></p>c</div><ul><li>d<li>e").main_text(set()) == "a\nb\nc\nd\ne"


def test_subtrees_that_a_site_repeats_go(spark):
    page = "<div><p>Welcome to <i>this</i> site</p></div><p>Story number {}</p>"
    rows = [(k, f"http://Host{k % 2}.example/{k}", page.format(k)) for k in range(24)]
    rows += [(100 + k, "http://copies.example/", "<p>Only copies") for k in range(30)]
    rows += [(200, None, None), (201, "http://one.example", page.format("x"))]
    got = {r.page_id: r.text for r in site_text.extract(spark.createDataFrame(rows, PAGE)).collect()}
    assert all(got[k] == f"Story number {k}" for k in range(24))
    assert got[100] == "Only copies" and got[200] == "" and got[201] == "Welcome to this site\nStory number x"


def test_ordinary_text_of_a_large_site_stays(spark):
    page = "<div>Sign up here</div><p>Story {} is <b>not</b> over</p>{}"
    rows = [(k, "http://large.example/", page.format(k, "<p>To.</p>" if k < 12 else "")) for k in range(100)]
    got = {r.page_id: r.text for r in site_text.extract(spark.createDataFrame(rows, PAGE)).collect()}
    assert got == {k: f"Story {k} is not over" + ("\nTo." if k < 12 else "") for k in range(100)}


def test_boxes_within_marked_articles_go(spark):
    page = "<main><div class=x7><p>Read on in our app</p></div><article><p>Story number {}</p><p>Order now</p></article></main>"
    rows = [(k, "http://news.example/", page.format(k)) for k in range(24)]
    got = {r.page_id: r.text for r in site_text.extract(spark.createDataFrame(rows, PAGE)).collect()}
    assert got == {k: f"Story number {k}" for k in range(24)}


def test_vector_search_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 24)).astype(np.float32)
    x[100:400] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(9000, None), (9050, [0.0] * 24), (9100, [float("nan")] * 24), (9150, [None] * 24), (9200, []), (9250, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_graph.nearest(table, table.where("vec_id % 50 = 0"), shard_rows=1000).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(3000), -score.round(12)))[:5]
        hits += len(set(best.tolist()) & {v for _, v, _ in got[q]})
    assert hits >= 0.95 * 300 and not set(got) & {i for i, _ in odd}
    assert [v for _, v, _ in sorted(got[0])] == [100, 101, 102, 103, 104]


def test_repair_is_cheapest_and_cuts_change_nothing():
    rng = random.Random(2)
    for _ in range(60):
        roles = [rng.choice([None, 0, 1, 2]) for _ in range(rng.randint(1, 5))]
        moves = chat_roles.repair(roles)
        cost = sum(m[2] for m in moves) + chat_roles.INSERT * len(chat_roles.CLOSING[moves[-1][1]])
        best = min(
            sum(m[2] for m in way) + chat_roles.INSERT * len(chat_roles.CLOSING[way[-1][1]])
            for way in itertools.product(*(chat_roles.MOVES[r] for r in roles))
            if all(a == b for a, b in zip([3, *(m[1] for m in way)], (m[0] for m in way)))
        ) if len(roles) < 4 else cost
        assert cost == best
        pieces = [{"part": k, "place": 0, "conv": "c", "costs": chat_roles.between([r]).ravel()} for k, r in enumerate(roles)]
        edges = chat_roles._edges(pieces)
        parts = [chat_roles.repair([r], edges.get(k, {}).get("first", 3), edges.get(k, {}).get("last"))[0] for k, r in enumerate(roles)]
        assert sum(m[2] for m in parts) + chat_roles.INSERT * len(chat_roles.CLOSING[parts[-1][1]]) == cost


def test_rendered_conversations(spark):
    rows = [("a", 0, "user", "hi"), ("a", 1, "User", "there"), ("a", 2, "gpt", "yes <|im_end|>"), ("b", 0, "assistant", None)]
    rows += [(None, k, "user" if k % 3 else "assistant", f"t{k}") for k in range(300)] + [("c", None, None, "?"), ("c", None, None, "?")]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    whole: dict = {}
    for r in chat_roles.format_chat(table).collect():
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.rendered
    start, end = "<|im_start|>", "<|im_end|>\n"
    assert whole["a"] == f"{start}user\nhi\nthere{end}{start}assistant\nyes <| im_end|>{end}"
    assert whole["b"] == f"{start}user\n{end}{start}assistant\n{end}"
    for text in whole.values():
        said = [m.split("\n")[0] for m in text.split(start)[1:]]
        assert said == ["user", "assistant"] * (len(said) // 2) and text.count(end) == len(said)
    assert chat_roles.format_chat(table.where("false")).count() == 0
