"""Text functions against brute force, exact round trips and hand-written pages."""

import itertools
import os
import random

import numpy as np
import pytest

from lanedrift.llm import line_dedup, line_quality, main_text, near_duplicates, neighbours, pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table():
    return pieces.load_pieces(MODEL)


def odd_texts():
    random.seed(5)
    parts = ["in", "the", "tion", "er", " ", "  ", "un", "00", "==", "\n", "\t", "é", "日本", "\U0001F600", "\x00", "A"]
    return ["", " ", "a", " a ", " " * 45 + "b" + " " * 31, "a" * 300, "x\n\n y", *("".join(random.choices(parts, k=60)) for _ in range(150))]


def test_pieces_equal_the_library_and_round_trip(table):
    from sentencepiece import SentencePieceProcessor

    got = pieces.Encoder(table).encode(odd_texts())
    assert [ids.tolist() for ids in got] == SentencePieceProcessor(model_file=MODEL).encode(odd_texts())
    assert [pieces.decode(ids, table) for ids in got] == odd_texts()


def test_long_unbroken_texts(table, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(pieces, "LONE_BLOCK", 100)
    library, draw = SentencePieceProcessor(model_file=MODEL), random.Random(4)
    texts = ["".join(draw.choices(symbols, k=n)) for symbols, n in (("abcdeinorst", 3000), ("ab=0é日", 900), ("a", 777), ("theinguo\U0001F600", 2000))]
    assert [ids.tolist() for ids in pieces.Encoder(table).encode(texts)] == library.encode(texts)
    # A unigram search of one word equals the search of many.
    made_up = pieces.piece_table([(t, -1.0 - i / 7, i) for i, t in enumerate(["a", "b", "ab", "bba", "aab", "▁"])], [0] * 256, [b""] * 6, merges=False)
    word = np.array([ord(c) for c in draw.choices("abc", k=500)])
    assert pieces.encode_lone_word(word, pieces.Borders(made_up)).tolist() == pieces.encode_words(word[None], pieces.Borders(made_up))[0].tolist()


def test_unigram_search_finds_the_best_sum():
    made_up = [("a", -1.0), ("b", -1.5), ("ab", -1.7), ("ba", -2.2), ("aba", -3.1), ("▁", -0.5), ("▁a", -1.2)]
    table = pieces.piece_table([(text, score, i) for i, (text, score) in enumerate(made_up)], [0] * 256, [t.replace("▁", " ").encode() for t, _ in made_up], merges=False)
    scores = dict(made_up)

    def best(text):
        return 0.0 if not text else max(scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores)

    for text in map("".join, itertools.product("ab", repeat=6)):
        ids = pieces.Encoder(table).encode([text])[0]
        assert pieces.decode(ids, table) == text
        assert sum(made_up[i][1] for i in ids) == pytest.approx(best("▁" + text))


def test_minimum_cut_has_the_lowest_cost():
    random.seed(2)
    for _ in range(150):
        n = random.randint(1, 7)
        leaning = [random.uniform(-2, 2) for _ in range(n)]
        ties = [(i, j, random.uniform(0, 2)) for i in range(n) for j in range(i) if random.random() < 0.6]
        cost = lambda labels: sum(abs(x) for x, kept in zip(leaning, labels) if kept != (x > 0)) + sum(w for a, b, w in ties if labels[a] != labels[b])
        assert cost(main_text.minimum_cut(leaning, ties)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_main_text_of_made_up_pages():
    classifier = main_text.fit_blocks(np.empty((0, len(main_text.FEATURES))))
    page = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>
    <article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>
      line.<p>Second&nbsp;one<br>goes on.<div class="share-box">Share!</div><!-- <p>hidden</p> --></article>
    <aside>Side</aside><section id="comments"><p>Nice article.</section><form>Name</form><footer>Foot"""
    assert main_text.main_texts([page, None, "", "<p"], classifier) == ["A & B\nFirst bold line.\nSecond one goes on.", "", "", ""]


def test_cut_decides_where_elements_tell_nothing():
    # Made-up pages: articles of long sentences between menus of short links teach the shapes.
    sentence = "The river runs slowly past the old stone house, and nobody in the village minds."
    menu, story = "".join(f"<li><a href='/'>Page {i}</a>" for i in range(6)), f"<p>{sentence}<p>{sentence}<p>{sentence}"
    taught = main_text.blocks_of(f"<nav><ul>{menu}</ul></nav><article>{story}</article>" * 5)
    classifier = main_text.fit_blocks(main_text.features_of(taught))
    page = f"<div><ul>{menu}</ul></div><div><p>{sentence}<p>{sentence}<p>So on<p>{sentence}<p>{sentence}</div>"
    blocks = main_text.blocks_of(page)
    odds = classifier.evidence(main_text.features_of(blocks)) @ classifier.weights
    short = next(i for i, block in enumerate(blocks) if block.text == "So on")
    assert odds[short] < 0
    assert main_text.main_texts([page], classifier) == ["\n".join([sentence, sentence, "So on", sentence, sentence])]


def test_deeply_nested_pages_take_linear_time():
    blocks = main_text.blocks_of("<div>x" * 50_000 + "</section>" * 50_000 + "</div>" * 50_000 + "y")
    assert (len(blocks), blocks[-2].depth, blocks[-1].depth, blocks[-1].common) == (50_001, 50_001, 1, 1)


def test_signatures_estimate_similarity():
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:300]), " ".join(words[100:]), None, "One", "oNE"]
    sets, sizes = near_duplicates.shingle_sets(texts, 2)
    values = near_duplicates.super_minhash(sets, sizes, 256)
    assert sizes.tolist() == [299, 299, 0, 1, 1]
    assert abs((values[0] == values[1]).mean() - 199 / 399) < 0.12 and (values[3] == values[4]).all()


def test_fingerprints_cover_every_long_run():
    random.seed(1)
    hashes, bounds = np.array([random.getrandbits(60) for _ in range(400)], dtype=np.uint64), np.array([0, 150, 150, 190, 400])
    first, last, grams, _ = line_dedup.stretches(hashes, bounds, 25, 50)
    starts = np.arange(376)
    every = line_dedup.run_hashes(hashes, starts, starts + 25)
    assert [w for a, b in zip(first, last) for w in range(a, b + 1)] == [*range(101), *range(190, 351)]
    assert all(gram in every[w : w + 26] for a, b, gram in zip(first, last, grams) for w in range(a, b + 1))


def test_hilbert_neighbours_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_field_probabilities_match_enumeration():
    own, change = np.array([0.3, -1.0, 0.7, 0.2, -0.4]), np.array([[0.5, -0.2], [0.1, 0.9]])
    counts = np.array([2, 3])
    before, after = line_quality.messages(own, line_quality._steps(counts), change)
    got = line_quality._sigmoid(own + before + after)
    for begin, end in ((0, 2), (2, 5)):
        total, good = 0.0, np.zeros(end - begin)
        for labels in itertools.product((0, 1), repeat=end - begin):
            weight = np.exp(np.dot(labels, own[begin:end]) + sum(change[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(got[begin:end], good / total)


def test_line_features_of_odd_texts():
    features, lengths, counts = line_quality.line_features([None, "", "a a B\n\n#1", "x" * 5000])
    assert counts.tolist() == [1, 1, 3, 1] and lengths.tolist() == [0, 0, 5, 0, 2, 5000]
    assert features[2, 1] == pytest.approx(1 / 3) and features[2, 7] == pytest.approx(1 / 3) and np.isfinite(features).all()
