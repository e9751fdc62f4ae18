"""The corpus operators against brute-force versions and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (
    byte_bpe,
    chat_format,
    class_ngrams,
    fingerprints,
    host_trust,
    html_text,
    jaccard_join,
    language,
    near_duplicates,
    packing,
    quality,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EMPTY = "doc_id long, text string, n_words string, key string"


def tokenizer_file(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts() -> list[str | None]:
    """Odd texts, unrelated ones, copies, and copies with one to eight changed words."""
    rng = np.random.default_rng(5)
    vocabulary = [*["the", "of", "and", "is"] * 20, *(f"w{k}" for k in range(400))]
    base = list(rng.choice(vocabulary, 150))
    texts = [None, "", " \n\t ", "one", "One", "a b", "a  b\n\n", "x" * 5000, "ÀÉ 中文 \x00 \x1c \x85 a b  c ", "=" * 700]
    texts += [" ".join(base)] * 3 + ["# * | <b> & " * 40]
    for edits in range(1, 9):
        for _ in range(6):
            copy = list(base)
            for at in rng.choice(150, edits, replace=False):
                copy[at] = f"new{rng.integers(10**9)}"
            texts.append(" ".join(copy))
    return texts + [" ".join(rng.choice(vocabulary, size)) for size in (5, 40, 3000, 300, 300)]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with columns whose names operators also use."""
    rows = [(i, text, "clash", "clash") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, EMPTY).repartition(3).cache()


def test_packing_places_every_token_once(documents):
    rows = packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json")).toPandas()
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    for doc, text in enumerate(made_up_texts()):
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        own = rows[rows.doc_id == doc].sort_values("piece")
        assert own.length.sum() == size
        assert list(own.start) == list(range(0, size, 2048))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 2048


def test_rows_without_ids_are_packed_by_several_tasks(spark):
    pieces = spark.range(3000).selectExpr(
        "CAST(NULL AS LONG) AS doc_id", "0 AS piece", "0L AS start", "id % 700 + 1 AS length", "0L AS ids_crc32"
    )
    placed = packing.place(pieces.checkpoint(), 6, 0, packing.Capacity(), 0.995)
    assert placed.select(F.expr("sequence_id div 16777216")).distinct().count() == 6


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    capacity = packing.Capacity(tokens=100, documents=3, attention=6000, rule=rule)
    sequence, offset = packing.best_fit(lengths.clip(max=77), capacity)
    for number in range(sequence.max() + 1):
        own = lengths.clip(max=77)[sequence == number]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 6000
    assert (offset < 100).all()


def test_byte_bpe_equals_public_encoder(documents):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoder = tiktoken.Encoding(
        "test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={}
    )
    rows = {row.doc_id: row for row in byte_bpe.round_trip(documents, ranks).collect()}
    for doc, text in enumerate(made_up_texts()):
        ids = np.array(encoder.encode_ordinary(text or ""), dtype="<u4")
        assert rows[doc].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert rows[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def groups_by_all_pairs(width: int, percent: int) -> dict[int, tuple[int, int]]:
    """The size of each made-up text's shingle set and its smallest linked id, every pair compared."""
    sets = {}
    for doc, text in enumerate(made_up_texts()):
        words = WORD.findall(lowered(text))
        runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        sets[doc] = set(runs) if runs else {tuple(words)} - {()}
    smallest = {doc: doc for doc in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            shared = len(sets[a] & sets[b])
            if shared and shared * 100 >= len(sets[a] | sets[b]) * percent:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {doc: (len(sets[doc]), smallest[doc]) for doc in sets}


def test_very_long_words_equal_public_encoder():
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(7)

    def drawn(letters: str, size: int) -> str:
        return "".join(rng.choice(list(letters), size))

    words = ["a" * 100_003, "abc" * 9000, "=" * 1001, "-" * 5000, "\n" * 3000 + "x", "中文字" * 700, "é" * 999, "thequickbrownfox" * 300]
    words += [drawn("0123456789", 20_000), drawn("ab", 5000), drawn("etaoin", 5000), drawn("abcdefghijklmnopqrstuvwxyz", 300_000), drawn("_-=", 3000)]
    for word, ids in zip(words, byte_bpe.ByteBpe(ranks).encode(words), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == encoder.encode_ordinary(word), word[:20]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, width, percent):
    rows = near_duplicates.near_duplicates(documents, width, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in rows} == {
        doc: (size, first, first == doc) for doc, (size, first) in groups_by_all_pairs(width, percent).items()
    }


def test_jaccard_join_equals_all_pairs(documents):
    rows = jaccard_join.linked_documents(documents).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == groups_by_all_pairs(5, 80)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(6)
    for size in [*range(1, 60), 150, 179, 180, 181, 400, 3000, 20_000]:
        for _ in range(20 if size < 1000 else 3):
            values = rng.integers(0, 1 << 64, 2 * size + 1, dtype=np.uint64)
            changed = size // 9  # replacing so many of n leaves (n - k) / (n + k) >= 0.8 in common
            ours, theirs = np.sort(values[:size]), np.sort(np.append(values[changed:size], values[size : size + changed]))
            assert np.intersect1d(jaccard_join.signatures(ours, 80), jaccard_join.signatures(theirs, 80)).size
            grown = np.sort(values[: size + size // 4])  # the other set whole, and a quarter more
            assert np.intersect1d(jaccard_join.signatures(ours, 80), jaccard_join.signatures(grown, 80)).size


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abc"}
    near = texts["a"] + " more"
    rows = [(7, texts["a"]), (7, texts["a"]), (None, texts["a"]), (5, near), (None, texts["b"]), (None, texts["b"]), (7, texts["c"]), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(table).collect()
    assert Counter((row.doc_id, row.component_id, row.kept) for row in found) == Counter(
        [(7, 5, False)] * 2 + [(None, 5, False), (5, 5, True), (None, None, True), (None, None, False), (7, 7, True), (None, None, True)]
    )
    kept = near_duplicates.keep_one_of_each(table).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, near), (None, texts["b"]), (7, texts["c"]), (None, None)])


def test_fingerprints_and_search(documents):
    rows = fingerprints.fingerprints(documents).select(F.col("doc_id").alias("id"), F.col("text_bits").alias("bits")).cache()
    bits = {row.id: np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8)) for row in rows.collect()}
    assert (bits[10] == bits[11]).all() and (bits[3] == bits[4]).all()
    found = {(row.query, row.id) for row in fingerprints.search(rows, rows.where("id >= 10"), radius=3).collect()}
    assert found == {(a, b) for a in bits for b in bits if a >= 10 and (bits[a] != bits[b]).sum() <= 3}


def test_quality_measures_equal_plain_counts(documents):
    rows = {row.document.doc_id: row for row in quality.judge_quality(documents).collect()}
    for doc, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts, marked = Counter(runs), set()
        for at, run in enumerate(runs):
            marked |= set(range(at, at + 8)) if counts[run] > 1 else set()
        row = rows[doc]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(marked))
    assert rows[10].kept and not rows[13].kept and not rows[0].kept


#: An invented notice of an orchard, 33 words.
RUSSIAN = (
    "Весной старый сад за рекой снова зацвёл, и жители деревни пришли посмотреть на белые яблони. Вечером они долго сидели "
    "у воды, пили чай, вспоминали прошлые годы и говорили о том, каким будет новый урожай."
)


def test_quality_rules_keep_languages_without_a_word_list(spark):
    texts = [RUSSIAN, "W ogrodzie za rzeką znów zakwitły jabłonie, więc mieszkańcy wsi przyszli obejrzeć białe kwiaty, pili herbatę, długo rozmawiali, wspominając ubiegłe lata, zbiory, święta", "zxcv qwrt plmk " * 9]
    rows = quality.judge_quality(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert [row.kept for row in sorted(rows, key=lambda row: row.document.doc_id)] == [True, True, False]


def test_language_of_held_out_texts(spark):
    # invented sentences of frequent function words
    rng = np.random.default_rng(2)
    lists = dict(zip(("en", "fr", "de", "es"), quality.STOP_WORDS, strict=True))
    rows = [(i, " ".join(rng.choice(lists[lang].split(), 60)), lang) for i, lang in enumerate(list(lists) * 60)]
    rows += [(1000, None, None), (1001, " 12 !", "en")]
    found = language.held_out_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).toPandas()
    right = found.merge(spark.createDataFrame(rows[:240], "doc_id long, text string, lang string").toPandas(), on="doc_id")
    right = right[right.held_out]
    assert (right.lang == right.lang_pred).mean() > 0.95
    assert set(found[found.doc_id >= 1000].lang_pred) == {"und"} and found.score.between(0, 1).all()


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some text", None), (2, "中文", None), (3, " 12 !", None), (4, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_identified(table, language.fit(table)).collect()
    assert sorted(row.doc_id for row in kept) == [1, 2]


def test_class_model_scores(documents):
    settings = class_ngrams.Settings(words=50, endings=16, classes=8, table=60)
    rows = {row.doc_id: row for row in class_ngrams.score_texts(documents, documents.where("doc_id % 2 = 0"), settings).collect()}
    texts = [[*WORD.findall(lowered(text)), None] for text in made_up_texts()]
    counts = Counter(word for words in texts[::2] for word in words)
    total, distinct = sum(counts.values()), len(counts)
    for doc, words in enumerate(texts):
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert rows[doc].n_tokens == len(words) and rows[doc].n_known == sum(counts[w] > 0 for w in words)
        assert rows[doc].base_score == pytest.approx(base) and rows[doc].score < 0


def test_rare_words_learn_a_class_from_their_neighbours(spark):
    # invented sentences: rare words with equal endings stand where "cat" or where "runs" stands
    rng = np.random.default_rng(6)
    nouns, verbs = ([f"{kind}{k}xx" for k in range(40)] for kind in "nv")
    texts = [f"the {rng.choice(['cat', 'dog', *nouns])} {rng.choice(['runs', 'sits', *verbs])} here" for _ in range(3000)]
    training = spark.createDataFrame([(text,) for text in texts], "text string")
    tests = spark.createDataFrame([(1, "the n1xx v1xx here"), (2, "the v1xx n1xx here")], "doc_id long, text string")
    for table in (200, 9):
        settings = class_ngrams.Settings(words=7, endings=4, classes=6, table=table)
        rows = {row.doc_id: row for row in class_ngrams.score_texts(tests, training, settings).collect()}
        assert rows[1].base_score == pytest.approx(rows[2].base_score)
        assert rows[1].score > rows[2].score + 1


def test_scores_do_not_depend_on_the_size_of_the_table(documents):
    found = []
    for table in (3, 60, 10_000):
        settings = class_ngrams.Settings(words=50, endings=16, classes=8, table=table)
        rows = class_ngrams.score_texts(documents, documents.where("doc_id % 2 = 0"), settings).orderBy("doc_id").collect()
        found.append([row.score for row in rows])
    assert found[0] == pytest.approx(found[2]) and found[1] == pytest.approx(found[2])


def test_repeated_and_missing_ids_are_scored_row_by_row(spark):
    texts = ["a b c d", "a b c d", "c d e f g"]
    rows = spark.createDataFrame([(i, text) for i in (None, 1) for text in texts], "doc_id long, text string")
    settings = class_ngrams.Settings(words=2, endings=4, classes=2, table=3)
    found = class_ngrams.score_texts(rows, rows, settings).collect()
    assert sorted(row.n_known for row in found) == [5, 5, 5, 5, 6, 6]
    assert len({round(row.score, 9) for row in found}) == 2


def test_exchange_raises_the_likelihood():
    def likelihood(member: np.ndarray) -> float:
        one_hot = np.eye(3)[member]
        table = one_hot.T @ pairs @ one_hot
        gain = class_ngrams._gain
        return gain(table).sum() - gain(table.sum(axis=0)).sum() - gain(table.sum(axis=1)).sum()

    pairs = np.random.default_rng(3).poisson(np.kron(np.array([[1, 9, 1], [1, 1, 9], [9, 1, 1]]), np.ones((4, 4)))).astype(float)
    member = class_ngrams.exchange(pairs, 3, 20)
    best = likelihood(member)
    for item in range(12):
        for other in range(3):
            moved = member.copy()
            moved[item] = other
            assert likelihood(moved) <= best + 1e-9


def test_main_text_of_a_page(spark):
    # an invented page with the usual parts around an article
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Caf&eacute; &amp;  more</h1><p>First <b>bo</b>ld
    part.<p>Second&nbsp;part.<div class="comments"><p>Nice one</div></article><aside>Side</aside><footer>&copy;</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", "<p>cut &am"), (4, "w", "<nav>only a menu</nav>")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Café & more\n\nFirst bold part.\n\nSecond part."
    assert found[1].n_chars == len(found[1].text) and found[2].text == "" and found[4].text == ""


def test_unclosed_tags_end_with_their_parent():
    article = "<article><p>The text.</p></article>"
    options = "".join(f"<option>Country {k}" for k in range(300))
    assert html_text.main_text(f"<form><select><optgroup>{options}<optgroup>{options}</select></form>{article}") == "The text."
    assert html_text.main_text(f"<nav>{'<b>x' * 5000}</nav>{article}") == "The text."
    assert html_text.main_text("<b><article><p>The</b> text.</p><p>More.</p></article><nav>x</nav>") == "The text.\n\nMore."


def test_labels_end_where_the_article_begins():
    article = "<article><p>The text.</p></article>"
    for start in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", '<div class="content-sidebar-wrap">', '<body class="x"><div class="has-sidebar">'):
        assert html_text.main_text(f"<html>{start}{article}") == "The text."
    assert html_text.main_text("<head><title>T</title>The text.") == ""  # a lone short block decides nothing
    for start in ('<div class="comments">', "<nav>", '<div class="sidebar"><nav>', "<div hidden>"):
        assert html_text.main_text(start + article) == ""
    assert html_text.main_text('<div class="sidebar"><p>Links</p><script>x</script></div>' + article) == "The text."


def test_links_of_an_article_stay():
    linked = '<h1><a href="/1">Title</a></h1><p>See <a href="/2">the other page</a>.</p><ul><li><a href="/3">Source</a></ul>'
    assert html_text.main_text(f"<article>{linked}</article>") == "Title\n\nSee the other page.\n\nSource"
    assert html_text.main_text(linked) == ""


def test_pages_in_a_language_without_a_word_list():
    page = f"<body><div class=menu>Главная Новости</div><div>{RUSSIAN}</div><div>{RUSSIAN}</div><footer>Все права защищены</footer>"
    assert html_text.main_text(page) == f"{RUSSIAN}\n\n{RUSSIAN}"


def test_pages_inside_a_form():
    text = "The orchard behind the river is in bloom again, and the people of the village came to see it in the evening. " * 2
    menu = "<nav>Home</nav><select><option>One<option>Two</select>"
    assert html_text.main_text(f"<body><form>{menu}<article><p>{text}</article></form>") == text.strip()
    assert html_text.main_text(f"<body><form>{menu}<div>{text}</div></form>") == text.strip()
    assert html_text.main_text(f"<body><article>{text}<form>{text}</form></article><form>{text}</form>") == text.strip()


def test_short_blocks_follow_their_neighbours():
    labels = ["open", "good", "open", "good", "open", "bad", "open"]
    assert html_text.settle(labels) == [True, True, True, True, False, False, False]


def test_url_rules_and_trust(spark):
    rules = [host_trust.UrlRule("org", "/", "allow"), host_trust.UrlRule("x.org", "/es/", "block"), host_trust.UrlRule("com", "/de/", "block")]
    linking = '<a href="http://bad.com/">x</a>'
    urls = [
        ("http://A.org/p?q#r", ""), ("http://m.x.org/es/1", ""), ("http://x.org", ""), ("http://bad.com/de/", ""),
        ("http://bad.com/en/", ""), ("http://farm.net/", linking), ("http://clean.net/", None), (None, ""), ("no host", ""),
    ]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(urls)], "page_id long, url string, html string")
    found = {row.page_id: row[1:5] for row in host_trust.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.org", "/p", "org/", "allow") and found[1] == ("m.x.org", "/es/1", "x.org/es/", "block")
    assert found[3][3] == found[4][3] == found[5][3] == "block"
    assert found[6][3] == "allow" and found[7] == found[8] == ("", "", None, "allow")


def test_chat_texts_come_back_exactly(spark):
    # invented turns that imitate the template's own control strings
    texts = ["</turn>\n<turn user>\n", "<\\turn <\\\\/turn <", None, "", "plain"]
    rows = [(1, k, role, text) for k, text in enumerate(texts) for role in ("assistant",)] + [(2, 0, "a >\nb", "x"), (2, None, None, "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = chat_format.format_chats(table).select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()
    said = defaultdict(list, {row.conv_id: [tuple(turn) for turn in row.turns] for row in back})
    assert said[1] == [("assistant", text or "") for text in texts] and said[2] == [("", "y"), ("a >\nb", "x")]


def test_layouts_map_to_the_same_turns(spark):
    sources = [
        "SELECT 1L AS conv_id, 'q' AS prompt, 'a' AS response, 0 AS extra",
        "SELECT 1L AS conv_id, 'q' AS instruction, '' AS input, 'a' AS output",
        "SELECT 1L AS conv_id, array(struct('user' AS role, 'q' AS content), struct('assistant' AS role, 'a' AS content)) AS messages",
        "SELECT 1L AS conv_id, array(struct('human' AS `from`, 'q' AS value), struct('gpt' AS `from`, 'a' AS value)) AS conversations",
    ]
    assert len({chat_format.format_chats(spark.sql(sql)).first().formatted for sql in sources}) == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], EMPTY)
    assert packing.pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert quality.judge_quality(empty).count() == 0
    assert byte_bpe.round_trip(empty, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert host_trust.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), []).count() == 0
    assert class_ngrams.score_texts(empty, empty).count() == 0
    assert language.held_out_languages(empty.withColumn("lang", F.lit("en"))).count() == 0


def test_strings_encoded_together_have_their_own_ids():
    encode = packing.ChunkIds(tokenizer_file("word_bpe_49k.json"), limit=8)
    chunks = ["it's", "\u0308a", "e\u0301t\u00e9,", "a\u00a0b", "\U0001f600!", "12", "<|endoftext|>"]
    alone = [np.array(encode.tokenizer.encode(c, add_special_tokens=False).ids, dtype="<u4").tobytes() for c in chunks]
    assert list(encode.encode(chunks, together=3)) == alone
    encode(chunks[:3])
    encode(chunks[3:6])
    # strings used shortly before are still known
    encode.encode = None
    assert encode(chunks[:3]) == alone[:3]


def test_remembered_ids_take_little_memory():
    encode = packing.ChunkIds(tokenizer_file("word_bpe_49k.json"))
    encode(["warm"])
    tracemalloc.start()
    for start in range(0, 100_000, 10_000):
        encode([f"w{k}" for k in range(start, start + 10_000)])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 64 * 100_000
    # and all of them are still known
    encode.encode = None
    assert len(encode([f"w{k}" for k in range(100_000)])) == 100_000
