"""The operators on small made-up tables with nulls, empty texts, repeated rows and clashing column names."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanedrift.llm import line_dedup, line_quality, main_text, mixing, near_duplicates, neighbours, personal_data, quality_rules, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, words long"


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(["the", "of", "river", "stone", "and", "to", "walks", "in", "green", "a", "slowly", "house", "under", "is"], k=n))


@pytest.fixture(scope="module")
def docs(spark):
    long = sentence(1, 200)
    rows = [(1, long), (2, long), (3, long + " end"), (4, sentence(2, 150)), (5, None), (6, ""), (7, " \n "), (8, "one"), (8, "one"), (None, long), (9, "x " * 400)]
    return spark.createDataFrame([(i, t, None if i == 4 else "en", None if i == 5 else "s", 0, "r", 1) for i, t in rows], DOCS)


def test_near_duplicates_match_all_pairs(spark):
    random.seed(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(60):
        words = list(base)
        for _ in range(random.choice([0, 1, 3, 6, 9])):
            words[random.randrange(120)] = f"z{random.random()}"
        texts.append(" ".join(words))
    texts += ["", None, "lone", "LONE"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(len(words) - 1, 1))} if words else set())
    name = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), name[i], name[i] == i) for i in range(len(texts))}


def test_one_large_group_of_copies_with_changes_of_their_own(spark):
    """Made-up copies of one text: the more words they change, the fewer others they resemble."""
    rng = random.Random(9)
    base, texts = [f"w{i}" for i in range(90)], []
    for _ in range(400):
        words = list(base)
        for place in rng.sample(range(90), rng.randrange(2, 9)):
            words[place] = f"z{rng.randrange(4)}"
        texts.append(" ".join(words))
    sets = [{*zip(t.split(), t.split()[1:])} for t in texts]
    name = list(range(400))
    root = lambda i: i if name[i] == i else root(name[i])
    for a in range(400):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                name[y] = x
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: root(i) for i in range(400)}


def test_near_duplicates_of_odd_rows(docs):
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([1, 4, 5, 6, 7, 8, 8, None, 9], key=str)


def test_repeated_passages_go(spark, docs):
    passage = "\n".join(sentence(i, 12) for i in range(6))
    rows = [(1, "own first\n" + passage), (2, passage + "\nown last"), (3, "short\nshort"), (4, None), (5, "")]
    got = {r.doc_id: (r.text, r.deleted) for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "text", "deleted").collect()}
    assert got == {1: (rows[0][1], 0), 2: ("own last", 6), 3: ("short\nshort", 0), 4: (None, 0), 5: ("", 0)}
    assert line_dedup.without_repeats(docs).columns == docs.columns


def test_passages_inside_lines_go(spark):
    passage = sentence(7, 60)
    rows = [(1, "it said " + passage + " and so on"), (2, "first\n\nwe read " + passage + "  here\nlast"), (3, sentence(7, 49)), (4, "x y " * 100)]
    got = {r.doc_id: (r.text, r.deleted) for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "text", "deleted").collect()}
    assert got == {1: (rows[0][1], 0), 2: ("first\n\nwe read here\nlast", 1), 3: (rows[2][1], 0), 4: (("x y " * 25).strip(), 1)}


def test_what_follows_a_frequent_line_is_found(spark):
    rows = []
    for i in range(0, 60, 3):  # the first document of three holds the common line only
        common, more = sentence(100 + i, 30), sentence(200 + i, 45)
        rows += [(i, f"{common}\n{sentence(300 + i, 40)}"), (i + 1, f"{common}\n{more}"), (i + 2, f"{common}\n{more}\nlast")]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "text").collect()}
    assert got == {i: "last" if i % 3 == 2 else text for i, text in rows}


def test_mix_reaches_its_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 40), f"s{i % 3}") for i in range(3000)]
    report = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    per = report.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("most")).collect()
    assert sum(r.target for r in per) == pytest.approx(1.5 * sum(r.source_size for r in per))
    assert all(abs(r.taken - r.target) < 0.02 * r.target and r.most <= 2 for r in per)
    assert mixing.mix_report(docs).count() == docs.count() and mixing.mix(docs).columns == docs.columns
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_every_copy_is_read_when_demand_reaches_it(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 50), "s") for i in range(90)], "doc_id long, text string, source string")
    even = mixing.MixSpec(schedules=(((0.0, 1.0), (1.0, 1.0)),))
    copies = sorted((time * r.target, r.size) for r in mixing.plan_mix(docs, even).collect() for time in r.positions)
    read = 0
    for word, size in copies:
        assert word == pytest.approx(read, abs=1e-6)
        read += size


def test_quality_rules_counts(spark, docs):
    rows = [(1, "a b c d e f a b c d e\nx $\nx $\n", "en"), (2, None, None)]
    got = {r.row.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (15, 15, 2, 1, 10)
    assert (got[2].n_words, got[2].base_failed, got[2].kept) == (0, True, False)
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://x/{i} é", random.Random(i // 2).randbytes(900).hex()) for i in range(40)] + [(7, None, None), (None, "u", "é"), (None, "u", "é")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_warc(df, f"{scratch}/archive")
    for range_bytes in (500, 1 << 20):  # most ranges of 500 bytes begin inside a record
        got = warc.read_warc(spark, f"{scratch}/archive", range_bytes).collect()
        assert len(got) == len(pages) and sum(r.record_type == "revisit" for r in got) == 20
        bodies = sorted(bytes(r.payload).decode() for r in got if r.payload is not None)
        assert bodies == sorted([p[2] for p in pages[1:40:2]] + ["", "é", "é"])


def test_revisits_name_the_largest_page_with_their_payload(spark, scratch):
    """Every payload stays readable, also where pages come out of a shuffle and agree in all columns."""
    texts = [random.Random(i).randbytes(600).hex() for i in range(5)]
    pages = [(i % 50, "u", texts[i % 5]) for i in range(100)] + [(60 + i, "u", "short") for i in range(3)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7), f"{scratch}/archive")
    got = warc.read_warc(spark, f"{scratch}/archive").collect()
    whole = {r.record_id: bytes(r.payload).decode() for r in got if r.record_type == "response"}
    number = lambda name: int(name.split(":")[2])
    assert sorted((number(name), text) for name, text in whole.items()) == sorted([(45 + i, texts[i]) for i in range(5)] + pages_of(pages[100:]))
    revisits = [(number(r.record_id), whole[r.refers_to]) for r in got if r.record_type == "revisit"]
    assert sorted(revisits + [(number(name), text) for name, text in whole.items()]) == sorted(pages_of(pages))


def pages_of(rows):
    return [(page_id, text) for page_id, _, text in rows]


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((300, 8)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0]), (20, vectors[20].tolist())]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    wide = vectors.astype(np.float64)
    for i in range(0, 300, 20):
        scores = np.round(wide @ wide[i], 9)
        assert got[i] == [int(j) for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
    assert len(got) == 15


def test_personal_data_places(spark):
    text = "é a.b@c.de_x@y.org 1.2.3.4.5 999.1.1.1 x 4111 1111-11111111 x +1 (200) 555-0100 x 12  34"  # made-up data
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("row.doc_id").collect()
    texts = {kind: [x.text for x in found[0][kind]] for kind in personal_data.KINDS}
    assert texts == {"email": ["a.b@c.de", "_x@y.org"], "ip": ["1.2.3.4"], "card": ["4111 1111-11111111"], "phone": ["+1 (200) 555-0100"]}
    assert all(text[x.start : x.end] == x.text for kind in personal_data.KINDS for x in found[0][kind])
    assert all(found[1][kind] == [] for kind in personal_data.KINDS)
    clean = personal_data.redact(spark.createDataFrame([(1, "to a@b.de or 1.2.3.4!"), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["to [email] or [ip]!", None]


def test_quality_scores_on_held_out_rows(spark):
    rows = [(i, sentence(i, 30) if i % 2 else sentence(i, 30).replace(" ", "%% ## "), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    clashing = df.select("doc_id", "text", F.lit(0).alias("label"), F.lit(0).alias("other"))
    field = line_quality.fit_quality(clashing, df.where("doc_id < 120").select("doc_id", "quality"))
    scored = line_quality.score_quality(df.select("doc_id", "text"), field).where("doc_id >= 120").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored)


def test_pages_without_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).count() == 0


def test_each_language_has_its_own_usual_characters(spark):
    # Made-up texts: one script without spaces between words, one with.
    dense = lambda i: " ".join("".join(random.Random(i * 1000 + j).choices("山川木火土金水日月", k=100)) for j in range(120))
    spaced = lambda i: " ".join("".join(random.Random(i * 1000 + j).choices("абвгдежз", k=5)) for j in range(150))
    rows = [(i, dense(i), "zh") for i in range(40)] + [(i, spaced(i), "ru") for i in range(100, 125)]
    rows += [(200, spaced(200), "bg"), (201, spaced(201), None), (202, spaced(202).replace("а", "#").replace("б", "%"), "ru")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [r.row.doc_id for r in judged if not r.kept] == [202]
    assert sorted(r.row.doc_id for r in judged if r.character_distance is None) == [200, 201]


def test_rare_kinds_get_a_threshold(spark):
    # Made-up data: one document in 500 holds an IP number.
    rows = [(i, f"the host 10.20.30.{i % 250} is up" if i % 500 == 7 else f"write to person{i}@mail.example.org today") for i in range(2000)]
    model = personal_data.fit_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert set(model.thresholds) == {"email", "ip"}


def test_trees_learn_from_every_find(spark, monkeypatch):
    tables, write = {}, personal_data.written
    monkeypatch.setattr(personal_data, "written", lambda df, name: tables.setdefault(name, write(df, name)))
    # Made-up addresses.
    docs = spark.range(4500).select(F.col("id").alias("doc_id"), F.format_string("please write to person%d@mail.example.org before noon today", "id").alias("text"))
    assert personal_data.fit_spans(docs) is not None
    assert tables["span-examples"].where("label = 1").agg(F.sum("n")).first()[0] == 4500


def test_trees_find_loose_forms_and_leave_decoys(spark):
    # All persons, numbers and addresses are made up for the test.
    draw = random.Random(8)

    def card():
        start = "4" + "".join(draw.choices("0123456789", k=14))
        double = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(start))
        return start + str(-double % 10)

    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    name = lambda: draw.choice(["ann", "bo.lee", "c_day", "dora7", "eve", "f.hill"])
    site = lambda: draw.choice(["river", "stone-house", "mail.green", "walks"]) + "." + draw.choice(["com", "org", "net", "de"])
    taught = []
    for i in range(600):
        number = card()
        find = [f"{name()}@{site()}", ".".join(str(draw.randrange(256)) for _ in range(4)), " ".join(number[j : j + 4] for j in (0, 4, 8, 12)), f"+1 ({digits(3)}) 555-{digits(4)}"][i % 4]
        taught.append((i, f"{sentence(i, 6)} {find} {sentence(i + 1, 6)}"))
    model = personal_data.fit_spans(spark.createDataFrame(taught, "doc_id long, text string"))
    planted = []
    for _ in range(40):
        number, (host, end) = card(), site().rsplit(".", 1)
        planted += [
            ("email", f"{name()} (at) {host} (dot) {end}"), ("ip", "[.]".join(str(draw.randrange(256)) for _ in range(4))),
            ("card", ".".join(number[j : j + 4] for j in (0, 4, 8, 12))), ("phone", f"({digits(3)}) 555-{digits(4)}"),
            (None, f"at {draw.randint(1, 9)}.{digits(2)}"), (None, f"house at {draw.choice(['noon', 'night'])}.Then"), (None, f"{draw.randint(10, 99)} {digits(3)} {digits(3)}"),
            (None, f"19{digits(2)}-20{digits(2)}-20{digits(2)}"), (None, f"20{digits(2)}/20{digits(2)}/20{digits(2)}/20{digits(2)}"),
        ]
    texts = [(i, f"{sentence(i, 5)} {text} {sentence(i + 7, 5)}") for i, (_, text) in enumerate(planted)]
    found = {r.row.doc_id: {x.kind for x in r.more} for r in personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    recall = {kind: np.mean([kind in found[i] for i, (k, _) in enumerate(planted) if k == kind]) for kind in personal_data.KINDS}
    false_finds = np.mean([bool(found[i]) for i, (k, _) in enumerate(planted) if k is None])
    assert min(recall.values()) >= 0.9 and false_finds <= 0.03


def test_rounding_of_long_vectors_loses_no_neighbour():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((50, 64))
    vectors = (100 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    vectors[:10] = vectors[0] * np.linspace(1, 0.9, 10, dtype=np.float32)[:, None]
    scores = np.sort(vectors.astype(np.float64) @ vectors[0].astype(np.float64))[::-1]
    # The same product summed in another order can be a few units in the last place larger.
    queries = pd.DataFrame({"query": [0], "vector": [vectors[0]], "least": [scores[4] + 4 * np.spacing(scores[4])]})
    blocks = pd.DataFrame({"ids": [np.arange(50).tobytes()], "vectors": [vectors.tobytes()]})
    assert sorted(neighbours._reachable(5)(queries, blocks)["vec_id"]) == [0, 1, 2, 3, 4]


def test_shapes_count_whole_blocks():
    block = main_text.Block("a" * 200 + "B" * 100 + "1" * 100, 0, 1, 1, (0,), 0, False)
    assert main_text.features_of([block])[0, 4:6].tolist() == [0.25, 0.25]


def test_widely_spaced_ip_numbers_are_searched(spark):
    model = personal_data.SpanModel((1.0,), (1.0,), {"ip": 0.0})  # takes every candidate
    docs = spark.createDataFrame([(1, "at 1 [.] 2 [.] 3 [.] 4")], "doc_id long, text string")  # made-up data
    assert [(x.start, x.end) for x in personal_data.find_personal_data(docs, model).first().more] == [(3, 22)]


def test_shingles_are_counted_before_they_are_dealt_out(spark):
    counted = near_duplicates.with_times(spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "node long, shingle long"))
    assert sorted(tuple(r) for r in counted.select("node", "shingle", "times").collect()) == [(1, 7, 2), (2, 7, 2)]
    assert "Window" not in counted._jdf.queryExecution().toString()
