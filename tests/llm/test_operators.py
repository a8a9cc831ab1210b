"""The corpus operators on small made-up rows, against brute force or the tokenizers' own libraries.

Texts here are invented for the tests, some of them odd on purpose.
"""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import chat, context_tree, html_text, line_dedup
from kestrel.llm.decontamination import contaminated
from kestrel.llm.language_model import context_tree_scores
from kestrel.llm.line_dedup import without_shared_passages
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.pieces import encode_pieces, piece_model
from kestrel.llm.quality import judged
from kestrel.llm.token_counts import token_counts
from kestrel.llm.toxicity import FEATURES, Field, fit_field, toxic_scores

SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi ra so tu ve".split()
ODD = [None, "", " \n\t ", "one", "x" * 5000, "a  b   c\n\n\nd\t", "日本語 😀 é"]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, exact and near copies, odd texts, a repeated row and a column with a clashing name."""
    texts = [" ".join(prose(i, 60)) for i in range(20)]
    near = prose(0, 60)
    near[30] = "changed"
    texts += [texts[3], " ".join(near), *ODD]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, score string")


def test_near_duplicates_match_all_pairs(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    sets = {k: shingles(t) for k, t in rows.items()}
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates(docs, "doc_id", "text", 3, 85).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: r.component_id for r in got} == root
    assert all(r.kept == (root[r.doc_id] == r.doc_id) and r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_language_model_beats_word_counts_on_unseen_texts(spark, docs):
    rows = [(100 + i, " ".join(prose(100 + i, 100))) for i in range(400)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = context_tree_scores(both, "doc_id", "text", F.col("doc_id") % 5 == 0).collect()
    assert len(got) == both.count()
    unseen = [r for r in got if r.held_out and r.doc_id >= 100]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.n_tokens == (1 if r.doc_id in (22, 23, 24) else r.n_tokens) and r.score < 0 for r in got)


def test_next_byte_chances_sum_to_one():
    data = np.frombuffer(" ".join(prose(1, 400)).encode(), np.uint8)
    codes, counts = np.unique(context_tree.grams_of(data), return_counts=True)
    nodes = context_tree.build(codes, counts, 0)
    for known in (*codes[::200], 0x7A7A7A7A7A00):  # the last context never occurs
        chances = 10 ** context_tree.predict(nodes, (known & ~0xFF) | np.arange(256))
        assert chances.sum() == pytest.approx(1)


def test_quality_counts_and_verdicts(spark):
    good = [(i, " ".join(prose(i, 50)) + ".") for i in range(40)]
    loud = [(100 + i, " ".join(w.upper() + "!!" for w in prose(i, 50))) for i in range(6)]
    twice = (200, " ".join(prose(1, 20) * 2))
    got = {r.doc_id: r for r in judged(spark.createDataFrame([*good, *loud, twice, (201, None)], "id long, text string"),
                                       "id", "text").collect()}
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in loud)
    assert got[200].n_repeat_words == 40 and got[200].base_failed
    assert got[201].n_words == 0 and not got[201].kept


def test_toxic_words_are_found_in_unseen_texts(spark):
    bad = [(" ".join([*prose(i, 20), "zorkish" + "ab"[i % 2], *prose(i + 1, 20)]), 1) for i in range(60)]
    fine = [(" ".join(prose(1000 + i, 40)), 0) for i in range(300)]
    field = fit_field(spark.createDataFrame(bad + fine, "text string, toxic int"))
    new = [(1, "well zorkishly said"), (2, " ".join(prose(7, 50))), (3, None), (4, "")]
    got = {r.id: r for r in toxic_scores(spark.createDataFrame(new, "id long, text string"), field, "text").collect()}
    assert [got[i].predicted for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert [(s.start, s.end) for s in got[1].spans] == [(5, 14)]


def test_rare_toxic_words_count_if_they_prove_right(spark):
    """Each of the made-up words is in 7 toxic texts only."""
    rare = ["zo" + a + b + "rk" for a in "bcdfg" for b in "aeiou"]
    bad = [(" ".join([*prose(i, 20), rare[i % 25], *prose(i + 500, 20)]), 1) for i in range(175)]
    fine = [(" ".join(prose(1000 + i, 40)), 0) for i in range(1000)]
    field = fit_field(spark.createDataFrame(bad + fine, "text string, toxic int"))
    new = [(i, " ".join([*prose(3000 + i, 20), word])) for i, word in enumerate(rare)]
    new += [(100 + i, " ".join(prose(4000 + i, 40))) for i in range(50)]
    got = toxic_scores(spark.createDataFrame(new, "id long, text string"), field, "text").where("predicted = 1").collect()
    assert {r.id for r in got} == set(range(25))


def test_toxicity_training_does_not_depend_on_the_order_of_rows(spark):
    bad = [(" ".join([*prose(i, 20), "zorkish"]), 1) for i in range(60)]
    rows = [*bad, *((" ".join(prose(1000 + i, 40)), 0) for i in range(300))]
    one, other = (fit_field(spark.createDataFrame(r, "text string, toxic int").coalesce(1), 30) for r in (rows, rows[::-1]))
    assert one.weights.any() and one.weights.tolist() == other.weights.tolist() and one.evidence == other.evidence


def test_benchmark_passages_are_found_in_any_case(spark):
    item, short = prose(1, 30), ["too", "short"]
    edited = [*item[:-1], "other"]
    texts = [" ".join([*prose(2, 50), *map(str.upper, item), *prose(3, 9)]), " ".join(edited), " ".join(item[:12]),
             " ".join(prose(4, 90)), None, "", "too short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in contaminated(docs, items).collect()}
    assert set(got) == {0, 1} and got[0].similarity == 1.0 and got[0].start_word == 50 and got[1].item_id == 7


def test_edited_benchmark_passages_are_found_down_to_the_least_similarity(spark):
    def weights(text):
        return {tuple(text[i:i + 5]): sum(map(len, text[i:i + 5])) for i in range(len(text) - 4)}

    items = {i: prose(i, 50) for i in range(400)}
    edited = {i: [*item[:25], "other", *item[26:]] for i, item in items.items()}
    want = set()
    for i, item in items.items():
        a, b = weights(item), weights(edited[i])
        if 100 * sum(a[s] for s in a.keys() & b) >= 80 * sum((a | b).values()):
            want.add((i, i))
    docs, bench = (spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], f"{key} long, text string")
                   for key, texts in (("doc_id", edited), ("item_id", items)))
    assert len(want) > 100 and {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()} == want


def test_passages_with_inserted_and_deleted_words_equal_a_search_over_every_window(spark):
    def shingles(text):
        return {tuple(text[i:i + 5]) for i in range(len(text) - 4)}

    rng = random.Random(5)
    word = lambda: "".join(rng.choices(SYLLABLES, k=3))  # of one length, so that all windows weigh the same
    items = {i: [word() for _ in range(rng.randint(30, 90))] for i in range(120)}
    texts = {}
    for i, item in items.items():
        copy = list(item)
        for _ in range(rng.randint(0, 2)):
            at, n = rng.randrange(len(copy)), rng.randint(1, 6)
            copy[at:at + rng.choice([0, n])] = [word() for _ in range(rng.choice([0, n]))]
        texts[i] = [*(word() for _ in range(rng.randint(0, 200))), *copy, *(word() for _ in range(rng.randint(0, 200)))]
        if i % 10 == 0:  # an exact copy far behind the edited one
            texts[i] += item
    want = {}
    for i, text in texts.items():
        b, length = shingles(items[i]), len(items[i])
        windows = [shingles(text[s:s + length]) for s in range(max(len(text) - length, 0) + 1)]
        best = max(len(a & b) / len(a | b) for a in windows)
        if best >= 0.8:
            want[i, i] = round(best, 9)
    docs, bench = (spark.createDataFrame([(i, " ".join(t)) for i, t in of.items()], f"{key} long, text string")
                   for key, of in (("doc_id", texts), ("item_id", items)))
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in contaminated(docs, bench).collect()}
    assert 40 < len(want) < 120 and got == want


def test_shared_passages_stay_in_the_earliest_document_only(spark):
    passage, short = " ".join(prose(1, 55)), "all rights reserved"
    texts = [f"first\n{passage}\n{short}", f"{short}\nsecond\n{passage}\nend", f"third\n{short}", None, "", passage]
    got = {r.doc_id: r.text for r in without_shared_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text").collect()}
    assert got == {0: texts[0], 1: f"{short}\nsecond\nend", 2: texts[2], 3: None, 4: "", 5: ""}


def test_passages_go_whose_lines_stand_alone_in_earlier_documents(spark):
    one, two = " ".join(prose(1, 30)), " ".join(prose(2, 30))
    texts = {1: f"{one}\na", 2: f"{two}\nb", 5: f"c\n{one}\n{two}\nd", 9: f"e\n{one}\n{two}\nf"}
    got = {r.doc_id: r.text for r in without_shared_passages(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "doc_id", "text").collect()}
    assert got == texts | {9: "e\nf"}


def test_moved_blocks_are_all_removed():
    a, b = list(range(10)), list(range(20, 30))
    assert line_dedup.common_blocks(a + b, b + [99] + a, [6] * 21, 50) == [*range(10), *range(11, 21)]


def test_repeated_passages_are_removed():
    once, twice = [7, 100, 101, 8], [1, 100, 101, 2, 100, 101, 3]
    assert line_dedup.common_blocks(twice, once, [5, 30, 30, 5], 50) == [1, 2]
    assert line_dedup.common_blocks(once, twice, [5, 30, 30, 5, 30, 30, 5], 50) == [1, 2, 4, 5]


def test_common_blocks_equal_a_search_over_all_stretches():
    rng = random.Random(5)
    for _ in range(2000):
        size = [rng.randint(1, 40) for _ in range(5)]
        a, b = (rng.choices(range(5), k=rng.randint(0, 9)) for _ in range(2))
        sizes = [size[line] for line in b]
        parts = {tuple(a[i:j]) for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
        want = {p for i in range(len(b)) for j in range(i + 1, len(b) + 1)
                if tuple(b[i:j]) in parts and sum(sizes[i:j]) >= 50 for p in range(i, j)}
        assert line_dedup.common_blocks(a, b, sizes, 50) == sorted(want)


def test_roles_are_repaired_at_least_cost():
    roles = lambda turns: [r["role"] for r in chat.repair([(t, t) for t in turns])]
    assert roles(["user", "assistant"]) == ["user", "assistant"]
    for turns in itertools.product(["system", "user", "assistant", "bot"], repeat=4):
        fixed = [None, *roles(turns)]
        assert all(b in chat.FOLLOWS[a] for a, b in itertools.pairwise(fixed)) and fixed[-1] == "assistant"
    assert chat.repair([("user", "a"), ("user", "b"), ("assistant", "c")])[0]["text"] == "a\n\nb"
    assert chat.repair([]) == []


def test_main_text_leaves_out_marked_parts():
    page = ("<body><header><h1>Site</h1></header><nav><a>menu</a></nav><article><h1>T &amp; U</h1><p>" + "word " * 40
            + "</p><p>Short.</p><script>x</script></article><div class='comments'><p>" + "me too " * 30 + "</p></div></body>")
    assert html_text.main_text(page) == "T & U\n\n" + " ".join(["word"] * 40) + "\n\nShort."
    assert html_text.main_text("") == html_text.main_text("<nav>menu</nav>") == ""


def test_main_text_keeps_titled_sections_and_what_follows_open_paragraphs():
    long = " ".join(["word"] * 40)
    page = (f'<body><article><p>{long}</p><h2 id="related-work">Related work</h2><section id="search-methods"><p>{long}</p>'
            f'</section><p class="notice">Hidden<p>{long}<ul><li class="share">Hidden<li>Item</ul></article></body>')
    assert html_text.main_text(page) == "\n\n".join([long, "Related work", long, long, "Item"])


def test_token_counts_and_pieces_equal_the_libraries(docs):
    import sentencepiece
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, model = Tokenizer.from_file(file), sentencepiece.SentencePieceProcessor(model_file=piece_model())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in token_counts(docs, "doc_id", "text", file).collect():
        assert row.n_tokens == len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert row.n_bytes == len(texts[row.doc_id].encode())
    for row in encode_pieces(docs, "doc_id", "text", piece_model()).collect():
        assert row.pieces == model.encode(texts[row.doc_id]) and row.decoded == texts[row.doc_id]


def test_special_strings_count_in_their_own_case_only(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|endoftext|> b", "a <|ENDOFTEXT|> b", "A<|EndOfText|>B Word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: len(Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, "doc_id", "text", file).collect()} == want


def test_empty_tables_give_empty_results(spark, docs):
    none, file = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    field = fit_field(spark.createDataFrame([], "text string, toxic int"))
    for result in (near_duplicates(none, "doc_id", "text"), judged(none, "doc_id", "text"),
                   context_tree_scores(none, "doc_id", "text", F.lit(True)), toxic_scores(none, field, "text"),
                   contaminated(none, items), contaminated(docs, items), without_shared_passages(none, "doc_id", "text"),
                   token_counts(none, "doc_id", "text", file), encode_pieces(none, "doc_id", "text", piece_model())):
        assert result.count() == 0


def test_odd_markup_never_stops_the_parser():
    rng = random.Random(2)
    parts = ["<b>", "</b>", "<p>", "<div class=ad>", "</div>", "<article>", "<![if x]>", "<![foo[x]]>", "<!", "<!--", "-->", "]]>",
             "<script>", "</script>", "<td>", "&#xD800;", "&#99999999999;", "words ", "<a href='", "'>", "<", "</", ">", "\x00", "<?php "]
    for _ in range(3000):
        html_text.main_text("".join(rng.choices(parts, k=rng.randint(1, 40))))
    assert html_text.main_text("<article><p>one <![if x]>two<![endif]></p></article>") == "one two"


def test_time_grows_with_the_page():
    for part in ("<b>", "<div>", "<p><button>", "</x>", "<b></i>", "<!--", "<a b"):
        began = time.process_time()
        html_text.main_text(part * 16000 + "x")
        assert time.process_time() - began < 3


def test_page_rows(spark):
    rows = [(1, "u", "<article>text &amp; more</article>", "x"), (1, "u", None, "x"), (None, None, "", "x"), (2, "u", "<![foo[x]]>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract_text(pages, "page_id", "url", "html")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got.collect()) == [(0, "", 0), (1, "", 0), (1, "text & more", 11), (2, "", 0)]
    assert html_text.extract_text(pages.limit(0), "page_id", "url", "html").count() == 0


def test_toxic_offsets_where_lower_case_is_longer():
    """The evidence is made up."""
    field = Field({"0zorkish": (9.0, 20.0)}, np.array([-3.0, 2.0] + [0.0] * (FEATURES - 2)), np.zeros((2, 2)))
    for text in ("well zorkish said", "İstanbul well Zorkish said İ", "İİ zorkish"):
        score, spans = field.tag(text)
        assert score > 0.5 and [text[a:b].lower() for a, b in spans] == ["zorkish"]
