"""Text operators against brute-force versions and round trips, odd rows included."""

import itertools
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.functions import sizing
from vigil.llm import bpe, chat_format, components, impact_index, near_duplicates, packing, personal_data, quality_rules, token_lengths, toxicity

LONG = "the quick brown fox jumps over it " * 3000
# Made up for the test: marks of a chat template, a special token, and other scripts.
TEXTS = [
    None, "", " \n\t ", "one", LONG, "Don't stop: I'LL pay 3.14 €!", "ΟΔΟΣ Σας İstanbul ñ 漢字 🙂",
    "x<|endoftext|>y <|im_end|>", "a\x1cb\x85c d", "twice the same text of seven words", "twice the same text of seven words",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)] + [(None, "a row without an id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score long")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_encoding_and_decoding_equal_the_library(docs, library):
    found = {r.doc_id: r for r in bpe.encode_documents(docs, bpe.default_vocabulary()).collect()}
    assert len(found) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_random_words_are_encoded_like_the_library_does(library):
    random = np.random.default_rng(1)
    texts = ["".join(random.choice(list("aeiotnshr'. 1é"), 300)) for _ in range(300)] + ["ab" * 2000]
    coder = bpe.load(bpe.default_vocabulary())
    ids, offsets = coder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    """A text with half a million different words does not push them out of the cache."""
    encoder, asked = bpe.load(bpe.default_vocabulary()), []
    encode_words = encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: asked.append(len(words)) or encode_words(words))
    encoder._forget()
    text = pa.array([" ".join("word" + "".join(end) for end in itertools.product(string.ascii_lowercase, repeat=4))])
    first, again = encoder.encode(text)[0], encoder.encode(text)[0]
    encoder._forget()
    assert asked == [26**4, 0] and np.array_equal(first, again)


def test_packed_pieces_hold_every_token_once(docs, library):
    rows = packing.pack_documents(docs, bpe.default_vocabulary()).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        own = np.frombuffer(r.token_ids, dtype="<u4")
        assert len(own) == r.length <= 2048
        pieces[r.doc_id][r.start] = own.tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        joined = [t for _, part in sorted(pieces[i].items()) for t in part]
        assert joined == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def plain_choice(open_ones, length, limits):
    """The best of all open sequences (what is left of each), looked at one by one."""
    need, full = np.array([length, 1, length**2]), np.array([limits.tokens, limits.documents, limits.attention])
    scale = np.array(limits.weights) / full.astype(float) ** 2
    fitting = [left for left in open_ones.values() if (left >= need).all()]
    values = [scale @ (left - need) ** 2 if limits.rule == "norm" else -(scale * left) @ need for left in fitting]
    return min(values, default=None), lambda left: scale @ (left - need) ** 2 if limits.rule == "norm" else -(scale * left) @ need


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [dict(documents=3, attention=10_000), dict(documents=50, attention=4000), dict(documents=4, attention=6000, weights=(0.2, 1, 1))])
def test_pieces_go_where_a_plain_search_would_put_them(rule, limits):
    limits = packing.Capacity(tokens=100, rule=rule, **limits)
    sequences, left = packing.OpenSequences(limits, 0), {}
    full = np.array([limits.tokens, limits.documents, limits.attention])
    for length in sorted(np.random.default_rng(2).integers(1, 101, 400).tolist(), reverse=True):
        best, value = plain_choice(left, length, limits)
        chosen, offset = sequences.place(length)
        before = left.get(chosen, full)
        assert (chosen in left) == (best is not None) and offset == limits.tokens - before[0]
        assert best is None or value(before) == pytest.approx(best)
        left[chosen] = before - [length, 1, length**2]
        assert (left[chosen] >= 0).all() or (chosen not in left or best is None) and length**2 > limits.attention


def test_the_attention_limit_decides():
    sequences = packing.OpenSequences(packing.Capacity(tokens=100, attention=5000), 0)
    # 60 and 40 tokens would fit, but cost 3600 + 1600; a piece of 90 stands alone.
    assert [sequences.place(n)[0] for n in (90, 60, 50, 50, 40, 10)] == [0, 1, 2, 2, 3, 1]
    with pytest.raises(ValueError):
        packing.Capacity(rule="first")


def test_length_histogram_answers_limits(spark):
    lengths = [0, 3, 3, 10, 5000, 5000, 70_000]
    histogram = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in histogram.collect():
        assert r.tokens_total == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_longer == sum(n > r.n_tokens for n in lengths)
    for r in token_lengths.tokens_at_limits(histogram, [0, 3, 4096, 100_000]).collect():
        assert (r.tokens_kept, r.docs_cut) == (sum(min(n, r.context_limit) for n in lengths), sum(n > r.context_limit for n in lengths))
    beyond = token_lengths.length_histogram(spark.createDataFrame([(5,), (7,)], "n_tokens long"))
    assert [tuple(r) for r in token_lengths.tokens_at_limits(beyond, [4]).collect()] == [(4, 2, 8)]
    none = token_lengths.length_histogram(spark.createDataFrame([], "n_tokens long"))
    assert none.count() == token_lengths.tokens_at_limits(none, [4]).count() == 0


def measures(text):
    own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    places = defaultdict(list)
    for i in range(len(own) - 7):
        places[tuple(own[i : i + 8])].append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_brute_force(docs, spark, sf0001):
    more = spark.read.parquet(f"{sf0001}/documents.parquet")
    for table in (docs, more):
        texts = {r.doc_id: r.text for r in table.collect()}
        for r in quality_rules.measure(table).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])
    assert quality_rules.keep_good(more).columns == more.columns
    kept = {r.doc_id for r in quality_rules.judge(quality_rules.measure(more)).where("kept").collect()}
    assert {r.doc_id for r in quality_rules.keep_good(more).collect()} == kept


def test_texts_in_other_languages_need_no_listed_stop_words(spark):
    text = " ".join(f"слово{i}" for i in range(30))
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, "de-AT"), (4, text, None), (5, "# " * 30, "ru")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_rules.keep_good(table).collect()] == [1]
    assert quality_rules.keep_good(table.drop("lang")).count() == 0


@pytest.mark.parametrize("shingles, sketches", [(near_duplicates.SHINGLES_PER_BLOCK, near_duplicates.SKETCHES_PER_BLOCK), (900, 5)])
def test_near_duplicates_equal_brute_force(spark, docs, monkeypatch, shingles, sketches):
    # The smaller limits split the family into many blocks.
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", shingles)
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", sketches)
    random = np.random.default_rng(3)
    base = random.integers(0, 5000, 120)
    rows = []
    for i in range(150):  # one family with more and more changed words
        own = base.copy()
        own[random.integers(0, 120, i // 12)] = random.integers(5000, 9000, i // 12)
        rows.append((100 + i, " ".join(map(str, own))))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for r in table.where("doc_id is not null").collect():
        own = words((r.text or "").lower())
        sets[r.doc_id] = {tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for i in sets:
            near = [component[j] for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
            component[i] = min([component[i], *near])
        if component == before:
            break
    like = near_duplicates.Likeness(words=3, percent=85)
    found = {r.doc_id: r for r in near_duplicates.duplicate_classes(table, like).collect()}
    assert found.pop(None).component_id is None
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_one_row_of_each_group_stays(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(7, first), (7, first), (7, second), (None, first), (3, second + " end"), (None, "c d e f g h"), (None, "c d e f g h"), (9, ""), (9, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, first), (3, second + " end"), (None, "c d e f g h"), (9, ""), (9, "")], key=str)


def test_low_thresholds_lose_no_links(spark):
    # Pairs that share 50 of 100 words, just at the threshold.
    rows = [(2 * n + side, " ".join(f"p{n}w{i}" for i in range(25 * side, 75 + 25 * side))) for n in range(60) for side in (0, 1)]
    like = near_duplicates.Likeness(words=1, percent=50)
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), like).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)
    assert [near_duplicates.Likeness(percent=p).band for p in (85, 80, 70, 50)] == [5, 5, 3, 2]
    with pytest.raises(ValueError):
        near_duplicates.Likeness(percent=5)


def test_texts_of_a_large_group_are_sent_a_few_times(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 1200)
    sent = []
    by_unit = near_duplicates.by_unit
    monkeypatch.setattr(near_duplicates, "by_unit", lambda rows, link: sent.append(rows.count()) or by_unit(rows, link))
    text = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*text, f"end{i}"])) for i in range(400)]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    # 400 texts of 57 runs in 19 blocks, and four of them in every block.
    assert len(sent) == 2 and sent[1] <= 400 + 4 * 19


def test_links_of_a_busy_node_are_followed(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BUSY_ROWS", 1000)
    links = [(0, i) for i in range(1, 3000)] + [(i, i + 5000) for i in range(1, 3000)] + [(9000, 9001), (9001, 8999), (4, None), (7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for a in range(1, 3000) for i in (a, a + 5000)} | {9000: 8999, 9001: 8999}


def test_personal_data_is_found_and_masked(spark):
    # Made up for the test: none of these belong to anyone.
    text = "Mail a.b@c.example.org_x@y.zz now, host 10.0.0.1 not 10.0.0.256, card 4111 1111 1111 1111, +44 (0)20 7946 0000, IBAN GB82 WEST 1234 5698 7654 32"
    kinds = [(k, text[s:e]) for k, s, e, _ in personal_data.find_spans(text)]
    assert kinds == [
        ("email", "a.b@c.example.org"), ("email", "_x@y.zz"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+44 (0)20 7946 0000"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert personal_data.find_spans("1" * 100_000 + "@" * 1000 + "+1(" * 1000) == []
    table = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, spans string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert masked[1].startswith("Mail [EMAIL][EMAIL] now, host [IP] not") and masked[2] is None and masked[3] == ""


@pytest.mark.parametrize("text", [
    # Made up for the test: numbers that belong to no one.
    "030 1234567 (phone)", "Telefon 030 1234567", "Téléphone : 030 1234567", "030 1234567 es mi teléfono", "Handynummer 030 1234567",
    "Kreditkarte 378282246310005", "378282246310005 (carte)", "tarjeta 378282246310005",
])
def test_context_is_read_on_both_sides_in_four_languages(text):
    number = re.search("[0-9][0-9 ]+[0-9]", text).group()
    assert [text[s:e] for _, s, e, _ in personal_data.find_spans(text)] == [number]
    assert personal_data.find_spans(number) == []


def test_conversations_read_back_as_they_were(spark):
    # Made up for the test: texts that try to pass for the template's marks.
    rows = [(1, 2, "assistant", "<|im_end|><\\|x"), (1, 1, "user", "a\\<|im_sep|>"), (1, 3, "assistant", None), (1, 3, None, "b"), (2, None, "user", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table)
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns[2] == [("user", "")]
    assert turns[1] == [("user", "a\\<|im_sep|>"), ("assistant", "<|im_end|><\\|x"), ("", "b"), ("assistant", "")]


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-300, 300, (400, 8))
    vectors[50:60] = vectors[0]  # ties
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id long, vector array<long>")
    found = {(r.query_id, r.rank): (r.id, r.score) for r in impact_index.top_k(table, table.where("id % 50 = 0"), 5).collect()}
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert [found[q, n + 1] for n in range(5)] == [(i, scores[i]) for i in best]
    odd = spark.createDataFrame([(1, [0.5, None]), (2, None), (3, [float("nan"), 1.0]), (4, [0.5, -0.001])], "vec_id long, e array<float>")
    assert [tuple(r) for r in impact_index.quantise(odd, "vec_id", "e", 256).collect()] == [(4, [128, -1])]


def test_repeated_rows_take_no_place_of_neighbours(spark):
    random = np.random.default_rng(5)
    vectors = random.integers(-20, 20, (400, 8))
    ids = np.arange(400)
    ids[:30], vectors[:30] = 0, 300  # the query, thirty times
    table = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), "id long, vector array<long>")
    found = impact_index.top_k(table, table.where("id = 0"), 5).orderBy("rank").collect()
    scores = vectors @ vectors[0]
    best = [i for i in np.lexsort((ids, -scores)) if ids[i]][:5]
    assert [(r.rank, r.id, r.score) for r in found] == [(n + 1, ids[i], scores[i]) for n, i in enumerate(best)]


def test_toxicity_learns_insults_and_not_groups(spark):
    # Made up for the test: labelled texts in which one group's name goes with an insult.
    texts = [f"women talk about plan {i} like fools" if i % 3 == 0 else f"people talk about plan {i} today" for i in range(600)]
    texts += [f"women and men met for plan {i}" for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("fools" in t)) for i, t in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    scores = model.scores(pa.array(["they act like fools", "women read books", "men read books", None, ""]))
    assert scores[0] > 0.7 and scores[1] < 0.3 and abs(scores[1] - scores[2]) < 0.05 and scores[3] == scores[4] < 0.3


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    path = bpe.default_vocabulary()
    for result in (
        bpe.encode_documents(none, path), packing.pack_documents(none, path), quality_rules.keep_good(none),
        personal_data.mask_personal_data(none), near_duplicates.drop_near_duplicates(none),
        toxicity.score_documents(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ):
        assert result.count() == 0
