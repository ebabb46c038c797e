"""Language model, quality classifier, main text, archives and chats."""

import io
import json
import math
import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewatch.llm import chat, recurrent, warc
from tidewatch.llm.language_model import score_texts
from tidewatch.llm.main_text import BlockField, extract_main_text, main_text, page_blocks, train_field
from tidewatch.llm.page_layouts import labelled_pages
from tidewatch.llm.quality import score_quality, train_quality_model
from tidewatch.session import fresh_dir


# --- language model

def test_gradients_equal_differences():
    w = {k: v.astype(np.float64) for k, v in recurrent.new_weights(np.arange(1, 1025)[::-1]).items()}
    draw = np.random.default_rng(0)
    texts = [np.append(draw.integers(1, recurrent.VOCABULARY, n), recurrent.END) for n in (5, 3, 7, 1)]
    window = next(recurrent._windows(texts, 2, 50))
    live = window[3].ravel() >= 0

    def loss(w):
        states, kept = recurrent._run(w, window[0], window[1], np.zeros((2, recurrent.STATE)))
        flat = states.reshape(-1, recurrent.STATE)[live].astype(np.float64)
        return -recurrent._log_probabilities(w, flat, window[2].ravel()[live]).mean(), states, kept

    _, states, kept = loss(w)
    for name, slope in recurrent.gradients(w, *window, states, kept).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle = w[name][at]
        w[name][at] = middle + 1e-3
        up = loss(w)[0]
        w[name][at] = middle - 1e-3
        down = loss(w)[0]
        w[name][at] = middle
        assert slope[at] == pytest.approx((up - down) / 2e-3, rel=1e-2)


def test_state_is_carried_across_windows():
    w = recurrent.new_weights(np.arange(1, 1025)[::-1])
    draw = np.random.default_rng(1)
    texts = [np.append(draw.integers(1, recurrent.VOCABULARY, n), recurrent.END).astype(np.int32) for n in (300, 2, 0, 90)]
    whole = recurrent.log_likelihoods(w, texts, lanes=4, steps=1000)
    np.testing.assert_allclose(recurrent.log_likelihoods(w, texts, lanes=2, steps=7), whole, rtol=1e-4)


def test_scores_against_plain_counts(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["a", "B", "c", "dd", "é"], k=draw.randrange(1, 40))) + f" rare{k % 30}" for k in range(200)]
    texts += [None, "", " \t", "unseen words", "a " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit(0))
    learned = range(0, 190)
    got = {r.doc_id: r for r in score_texts(df, F.col("doc_id") < 190).collect()}
    counts = Counter()
    for k in learned:
        counts.update(texts[k].encode().lower().split())
        counts[None] += 1
    total = sum(counts.values())
    for k, text in enumerate(texts):
        words = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[k].base_score == pytest.approx(base) and got[k].score < 0
    new, seen = (spark.createDataFrame([(1000 + k, f"a {w}")], df.columns[:2]) for k, w in enumerate(("neverseen", "rare7")))
    pair = {r.doc_id: r.score for r in score_texts(df.select("doc_id", "text").union(new).union(seen), F.col("doc_id") < 190).collect()}
    assert pair[1000] < pair[1001]  # a made-up word is less likely than a rare one
    assert score_texts(df.limit(0), F.lit(True)).count() == 0
    assert score_texts(df.limit(3), F.lit(False)).count() == 3


# --- quality

@pytest.fixture(scope="module")
def graded(spark):
    """Made-up documents: sentences, rows of cells, and sentences with an insult."""
    draw = random.Random(9)
    rows, labels = [], []
    for k in range(900):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(20, 120))]
        kind = k % 6
        if kind == 1:
            words[3], words[9] = "nasty", "awful,"
        rows.append((k, " | ".join(words) if kind == 0 else " ".join(words) + ".", "en", f"s{k % 7}"))
        if k < 700:
            labels.append((k, int(kind != 0), int(kind == 1)))
    docs = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", "en", "s1"), (None, "w1 w2", "xx", "")],
                                 "doc_id long, text string, lang string, source string")
    return docs, spark.createDataFrame(labels + [(3000, None, 1)], "doc_id long, quality int, toxic int")


def test_quality_on_documents_without_labels(graded):
    docs, labels = graded
    model = train_quality_model(docs, labels)
    scored = score_quality(docs.withColumn("quality_score", F.lit("x")), model).toPandas()
    assert len(scored) == 903 and scored.quality_score.between(0, 1).all()
    unseen = scored[(scored.doc_id >= 700) & (scored.doc_id < 900)]
    right = (unseen.quality_score >= 0.5) == (unseen.doc_id % 6 > 1)
    assert right.mean() > 0.95


def test_views_teach_each_other_on_the_whole_table(spark):
    """Made-up table rows use words that no labelled document has; the text view can only learn them from the other view."""
    draw = random.Random(4)
    rows, labels = [], []
    for k in range(8000):
        poor, labelled = k % 3 == 0, k < 2400
        words = [f"w{draw.randrange(300)}" for _ in range(12)]
        if poor:
            words[2:6] = [("old" if labelled else "new") + str(draw.randrange(5)) for _ in range(4)]
        rows.append((k, (" | " if poor and k < 7800 else " ").join(words) + ".", "en", "s"))
        if labelled:
            labels.append((k, int(not poor), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = []
    for rounds in (0, 2):
        scored = score_quality(docs.where("doc_id >= 7800"), train_quality_model(docs, labels, rounds)).toPandas()
        found.append(((scored.text_score < 0.5) == (scored.doc_id % 3 == 0)).mean())
    assert found[0] < 0.8 and found[1] > 0.95


def test_quality_without_labels_keeps_everything(graded):
    docs, labels = graded
    assert train_quality_model(docs, labels.limit(0)) is None
    assert score_quality(docs, None).where("quality_score = 1").count() == docs.count()


# --- main text

def test_main_text_of_layouts_not_trained_on():
    field = train_field(labelled_pages(300))
    right = [main_text(html, field) == "\n".join(texts) for html, texts in labelled_pages(150, seed=77)]
    assert np.mean(right) > 0.9


def test_blocks_of_broken_markup():
    html = "<head><title>t</title><body><p>a&amp;b <b>c<p>d\n e<script>x</script></div><ul><li>f<li>g</ul><!-- no --><br>h"
    assert [text for _, text, _ in page_blocks(html)] == ["a&b c", "d e", "f", "g", "h"]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> &nbsp; </p>") == []


def test_viterbi_finds_the_best_labelling():
    draw = np.random.default_rng(5)
    field = BlockField()
    field.weights[:50], field.moves, field.start = draw.normal(size=(50, 2)), draw.normal(size=(2, 2)), draw.normal(size=2)
    page = [draw.integers(0, 50, 3) for _ in range(8)]

    def score(labels):
        own = sum(field.weights[f, y].sum() for f, y in zip(page, labels))
        return own + field.start[labels[0]] + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))

    every = [[(k >> t) & 1 for t in range(8)] for k in range(256)]
    assert list(field.label(page)) == max(every, key=score)
    weights = np.exp([score(y) for y in every])
    expected = (weights[:, None] * np.array(every)).sum(0) / weights.sum()
    np.testing.assert_allclose(field.marginals(page)[0][:, 1], expected)


def test_extraction_keeps_every_row(spark):
    rows = [(1, "u", "<article><p>Some text that is long enough.</p></article>", 0), (1, "u", None, 0), (None, None, "", 0)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, ""), (1, "Some text that is long enough.")]


# --- archives

def test_archives_give_back_every_page(spark):
    draw = random.Random(1)
    pages = [(k, f"https://x.org/{k}?a=ü b\r\nInjected: 1", "<p>" + " ".join(draw.choices(["alpha", "beta", "é"], k=k)) + "</p>") for k in range(120)]
    pages += [(500, None, pages[100][2]), (501, "u", pages[100][2]), (502, "u", None), (503, "u", ""), (504, "u", "x" * 99), (505, "u", "x" * 99), (506, "u", "y" * 3_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    archives = warc.write_archives(df, fresh_dir(spark, "archives"))
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(pages) and all(r.problem is None for r in got.values())
    for page_id, _, html in pages:
        row = got[page_id]
        assert row.payload_bytes == len((html or "").encode())
        assert (row.record_type, row.refers_to) == (("revisit", 100) if page_id in (500, 501) else ("response", None))
        assert row.payload == (None if row.record_type == "revisit" else (html or "").encode())
    assert warc.read_archives(warc.write_archives(df.limit(0), fresh_dir(spark, "archives"))).count() == 0


def test_an_archive_is_a_dictionary_and_one_frame_for_each_record():
    out = io.BytesIO()
    out.close, closed = (lambda: None), out.close
    writer = warc.ArchiveWriter(out)
    records = [warc.record_bytes(k, "u", f"<p>common words and number {k}</p>".encode() * 20, 1, "d", None) for k in range(300)]
    for record in records:
        writer.add(record)
    writer.close()
    data = out.getvalue()
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_MAGIC
    assert list(warc.read_frames(io.BytesIO(data))) == records
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(warc.read_frames(io.BytesIO(data[:-5])))
    closed()


def test_damaged_records_are_told():
    good = warc.record_bytes(1, "u", b"text", 4, "982d9e3eb996f559e633f4d194def3761d909f5a3b647d1a851fead67c32c9d1", None)
    assert warc.parse_record(good)["problem"] is None
    assert "digest" in warc.parse_record(good.replace(b"text\r", b"tex!\r"))["problem"]  # damaged on purpose
    assert "length" in warc.parse_record(good[:-6])["problem"]
    assert "version" in warc.parse_record(b"HTTP/1.1")["problem"]
    assert "missing" in warc.parse_record(good.replace(b"WARC-Date", b"WARC-Data"))["problem"]


# --- chats (all turns are made up for the tests)

PIECES = st.lists(st.sampled_from([*[m for pair in chat.MARKERS.values() for m in pair], *chat.NAMED, "\\", "<", "/", "[", "s>", "a", "\n"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "<|x|>"]), PIECES | st.text()), max_size=5))
def test_formatted_turns_read_back(turns):
    pieces = [chat.format_turn(role, text) for role, text in turns]
    assert chat.parse_turns("".join(p[0] for p in pieces)) == turns
    learned = [chat.unescape(p[start:end]) for p, start, end in pieces]
    assert learned == [text if role == "assistant" else "" for role, text in turns]


def test_layouts_give_the_same_turns(spark):
    records = [
        {"id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
        {"id": 2, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
        {"id": 3, "prompt": "hi", "response": "yo"}, {"id": 4, "prompt": "hi", "completion": "yo"},
        {"id": 5, "instruction": "hi", "output": "yo"}, {"conv_id": 6, "turn": 0, "role": "user", "text": "hi"},
        {"conv_id": 6, "turn": 1, "role": "assistant", "text": "yo"},
    ]
    lines = [json.dumps(r) for r in records] + [None, "{", '{"id": 1, "other": 2}', '{"id": "x", "prompt": "a", "response": "b"}']
    turns = chat.canonical_turns(spark.createDataFrame([(x, 1) for x in lines], "record string, role int")).toPandas()
    good = turns[turns.problem.isna()].sort_values(["conv_id", "turn"])
    assert [tuple(x) for x in good[["role", "text"]].to_numpy()] == [("user", "hi"), ("assistant", "yo")] * 6
    assert sorted(turns.problem.dropna()) == ["not JSON", "not JSON", "the conversation's id is not a whole number", "unknown layout"]
    more = chat.record_turns({"id": 1, "instruction": "a", "input": "b", "output": "c"}, chat.LAYOUTS[-1])
    assert more == [(0, "user", "a\n\nb"), (1, "assistant", "c")]


def test_conversations_with_odd_turns(spark):
    turns = [(1, 0, "user", None), (1, 1, "assistant", "x</s>"), (1, 1, "assistant", "x</s>"), (2, None, None, "t"), (None, 0, "user", "u")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert (got[1].n_turns, got[1].loss_chars) == (3, 10) and got[2].n_turns == got[None].n_turns == 1
    assert chat.read_back(formatted.limit(0)).count() == 0
