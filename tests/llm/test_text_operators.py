"""Operators that read one text at a time: fixed cases, held-out texts and odd rows. All texts are made up."""

import random

import numpy as np

from shoplake.llm import decontamination, language, ngrams, toxicity
from shoplake.llm.decontamination import ItemIndex, find_leaks
from shoplake.llm.extraction import main_text, with_main_text
from shoplake.llm.licenses import Notices, with_licenses
from shoplake.llm.personal_data import features, find_spans, judge, proposed_spans, redacted, strict_spans, with_personal_data

ENGLISH = "the weather was fine and they walked along the river with their dog before going home to have dinner"
FRENCH = "le temps était beau et ils marchaient au bord de la rivière avec leur chien avant de rentrer pour dîner"


def sentences(words, n, seed):
    rnd = random.Random(seed)
    return [" ".join(rnd.choices(words.split(), k=30)) for _ in range(n)]


def test_language_labels_spans(spark, odd_docs, no_docs):
    model = language.train(sentences(ENGLISH, 20, 1) + sentences(FRENCH, 20, 2), ["en"] * 20 + ["fr"] * 20)
    texts = [ENGLISH + ". " + FRENCH + " " + FRENCH, "THE RIVER", None, "12 !", "日本語"]
    names, share, spans = language.identify(model, texts)
    assert names == ["fr", "en", "und", "und", "en"] and share[4] == 0
    assert [s[0] for s in spans[0]] == ["en", "fr"] and abs(spans[0][0][1] - 19) <= 2
    assert language.with_language(odd_docs, model).count() == odd_docs.count()
    assert {r.lang_pred for r in language.with_language(odd_docs, language.train_on(no_docs)).collect()} == {"und"}


def test_languages_of_less_common_scripts():
    texts = {"te": "తెలుగు భాష చాలా అందమైనది", "gu": "ગુજરાતી ભાષા ખૂબ સુંદર છે", "am": "አማርኛ በጣም ቆንጆ ቋንቋ ነው", "vai": "ꕙꔤ ꕙꔤ ꕙꔤ", "en": ENGLISH}
    model = language.train(list(texts.values()), list(texts))
    names, share, _ = language.identify(model, [*texts.values(), "ភាសាខ្មែរ"])
    assert names[:-1] == list(texts) and (share[:-1] == 1).all() and share[-1] == 0


def test_best_path_equals_a_plain_search():
    rng = np.random.default_rng(2)
    scores, path = rng.normal(0, 3, (40, 3)), np.repeat([0, 1, 5], [12, 1, 27])
    got = language.best_path(scores, path, 2.0)
    for p in (0, 1, 5):
        own = scores[path == p]
        best = {k: (own[0, k], [k]) for k in range(3)}
        for line in own[1:]:
            best = {k: max((v + line[k] - 2.0 * (j != k), [*way, k]) for j, (v, way) in best.items()) for k in range(3)}
        assert got[path == p].tolist() == max(best.values())[1]


def test_best_path_does_not_depend_on_blocks(monkeypatch):
    rng = np.random.default_rng(3)
    for trial in range(60):
        scores = rng.integers(-3, 3, (90, 4)).astype(float) if trial % 2 else rng.normal(0, 3, (90, 4))
        scores[rng.random((90, 4)) < 0.1] = -np.inf
        path = np.sort(rng.integers(0, 4, 90))
        monkeypatch.setattr(language, "BLOCK", 1000)
        whole = language.best_path(scores, path, 2.0)
        for block in (1, 7, 32):
            monkeypatch.setattr(language, "BLOCK", block)
            assert language.best_path(scores, path, 2.0).tolist() == whole.tolist()


def test_long_texts_read_in_batches_equal_one_pass(monkeypatch):
    """The texts are made up; some end in signs or have words longer than a batch."""
    model = language.train(sentences(ENGLISH, 20, 1) + sentences(FRENCH, 20, 2), ["en"] * 20 + ["fr"] * 20)
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices(sentences(ENGLISH, 5, 3) + sentences(FRENCH, 5, 4) + ["12 !", "x" * 700, " " * 900], k=k)) for k in (0, 1, 3, 30, 9, 2, 40)]
    texts += [None, texts[3] + " " * 2000, "a", " " * 2000 + texts[4]]
    weights = np.random.default_rng(1).normal(0, 1, toxicity.BUCKETS)
    names, share, spans = language.identify(model, texts)
    worst = toxicity.worst_windows(texts, weights, 0.5)
    assert [sum(n for _, n in own) for own in spans] == [len([w for w in (t or "").split() if w.isalpha()]) for t in texts]
    for chars in (50, 333, 1000):
        monkeypatch.setattr(ngrams, "BATCH_CHARS", chars)
        again = language.identify(model, texts)
        assert again[0] == names and np.allclose(again[1], share) and again[2] == spans
        assert np.allclose(toxicity.worst_windows(texts, weights, 0.5), worst)


def test_toxicity_finds_insults_and_misspellings(odd_docs):
    bad = ["idiot", "moron", "stupid", "scum"]
    clean = sentences(ENGLISH + " " + FRENCH, 300, 3)
    rnd = random.Random(4)
    toxic = [" ".join([*t.split()[:12], rnd.choice(bad), *t.split()[12:]]) for t in sentences(ENGLISH + " " + FRENCH, 300, 5)]
    model = toxicity.train(clean[:200] + toxic[:200], [0] * 200 + [1] * 200)

    def odds(texts):
        return model.scale * toxicity.worst_windows(texts, model.weights, model.bias) + model.shift

    assert (odds(clean[200:]) < 0).mean() > 0.95 and (odds(toxic[200:]) >= 0).mean() > 0.95
    assert (odds([ENGLISH + " you idiiot " + ENGLISH, ENGLISH + " stuppid " + ENGLISH]) > 0).all()
    scored = toxicity.with_toxicity(odd_docs, model)
    assert scored.filter("toxicity is null").count() == 0 and scored.filter("text is null and toxicity > 0").count() == 0


def test_search_finds_every_item_above_the_threshold():
    rnd = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)]
    index = ItemIndex([(i, " ".join(rnd.choices(vocabulary, k=20))) for i in range(150)])
    hits = 0
    for item in range(60):
        own = [t for t, held in enumerate(index.postings) if rnd.random() < 0.5 and any(k == item for k, _ in held)]
        terms = sorted({*own, *rnd.sample(range(len(index.terms)), 150)})
        scores = {}
        for t in terms:
            for k, w in index.postings[t]:
                scores[k] = scores.get(k, 0) + w
        found = {k for k, s in scores.items() if s >= 0.4}
        hits += len(found)
        assert set(index.search(terms)) == found
    assert hits


def test_leaks_need_question_and_answer(spark, odd_docs, no_docs):
    question, answer = "Which of the seven rivers flows past the old mill of the town", "It is the narrow one behind the chapel"
    benchmark = spark.createDataFrame([(1, f"{question}? {answer}."), (2, None), (None, "x"), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{ENGLISH} {question.upper()}?\n{answer}! {ENGLISH}"), (2, f"{ENGLISH} {question} {ENGLISH}"), (3, ENGLISH)], "doc_id long, text string")
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(docs, benchmark).collect()} == {1: [1], 2: [], 3: []}
    assert find_leaks(odd_docs, benchmark).filter("size(leaks) > 0").count() == 0
    assert find_leaks(docs, no_docs.selectExpr("doc_id item_id", "text")).filter("size(leaks) > 0").count() == 0


def test_leaks_in_scripts_without_spaces_and_of_one_word(spark):
    items = {1: "这条河流经过哪座古老的城市？它流过北方的旧都。", 2: "日本で一番高い山はどれですか。富士山です。", 3: "แม่น้ำสายใดไหลผ่านเมืองเก่า", 4: "photosynthesis"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = [(i, f"今天天气很好，我们去散步“{t}”然后回家吃饭。 วันนี้{t}อากาศดี") for i, t in items.items() if i < 4]
    docs += [(4, "the river and photosynthesis photosynthesis"), (5, "photosynthesis of plants"), (6, "今天天气很好，我们去河边散步。"), (7, "these photosynthesis, as said")]
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert got == {1: [1], 2: [2], 3: [3], 4: [4], 5: [4], 6: [], 7: [4]}


def test_several_indexes_find_what_one_finds(spark, monkeypatch):
    items = [f"Which of the {w} rivers flows past the old {w} mill? It is the one behind the {w} chapel." for w in ("seven", "narrow", "northern", "muddy", "quiet")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(0, " ".join(items)), (1, f"{ENGLISH} {items[3]}"), (2, ENGLISH), (2, None)], "doc_id long, text string")
    leaks = [sorted([r.doc_id, sorted(x.item_id for x in r.leaks)] for r in find_leaks(docs, benchmark).collect())]
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 2)
    leaks.append(sorted([r.doc_id, sorted(x.item_id for x in r.leaks)] for r in find_leaks(docs, benchmark).collect()))
    assert leaks[0] == leaks[1] == [[0, [0, 1, 2, 3, 4]], [1, [3]], [2, []], [2, []]]


def test_license_filters_lose_no_template():
    rnd = random.Random(8)
    vocabulary = [f"w{i}" for i in range(90)]
    templates = {f"t{i}": [" ".join(rnd.choices(vocabulary, k=rnd.choice((12, 20, 30, 40))))] for i in range(40)}
    notices = Notices(templates, {w.encode(): rnd.randrange(20) for w in vocabulary})
    hits = 0
    for _ in range(300):
        notice = [w for w in rnd.choice(list(templates.values()))[0].split() if rnd.random() < 0.95]
        words = rnd.choices([*vocabulary, "other"], k=rnd.randrange(80)) + notice + rnd.choices([*vocabulary, "other"], k=rnd.randrange(80))
        expected = set()
        for label, (text,) in templates.items():
            own, half = set(text.split()), 24 if len(text.split()) <= 24 else 48
            blocks = [set(words[at : at + 2 * half]) for at in range(0, max(1, len(words) - half), half)]
            if any(10 * len(own & block) >= 9 * len(own) for block in blocks):
                expected.add(label)
        hits += len(expected)
        assert notices.scan(" ".join(words))["labels"] == ",".join(sorted(expected))
    assert hits > 200


def test_license_notices(spark, odd_docs):
    texts = [
        "Released UNDER the MIT license, and again under the MIT-license.",
        "x " * 100 + "This program is licensed under the GNU General Public License, version 3. " + "x " * 100,
        "the license of the general public is a version of their mit",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in with_licenses(docs).collect()}
    assert got == {0: (11, 2, 1, 7, "mit", "mit"), 1: (212, 0, None, None, "", "gpl-3"), 2: (12, 0, None, None, "", ""), 3: (0, 0, None, None, "", "")}
    assert with_licenses(odd_docs).count() == odd_docs.count()


def test_standard_license_notices_in_full(spark):
    grant = "under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    own = " ".join(f"term{i}" for i in range(70))
    notices = {
        "gpl-3": "This program is free software: you can redistribute it and/or modify it " + grant.format("General", 3),
        "gpl-2": "This program is free software; you can redistribute it and/or modify it " + grant.format("General", 2),
        "lgpl-2.1": "This library is free software; you can redistribute it and/or modify it " + grant.format("Lesser General", 2.1),
        "cc-by": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.",
    }
    docs = spark.createDataFrame([(k, "x " * before + v + " x" * 90) for k, v in notices.items() for before in (0, 13, 37, 90)], "label string, text string")
    assert {(r.label, r.labels) for r in with_licenses(docs).collect()} == {(k, k) for k in notices}
    docs = spark.createDataFrame([("x " * before + own + " x" * 90,) for before in (0, 23, 71, 200)], "text string")
    assert {r.labels for r in with_licenses(docs, {"own": [own]}).collect()} == {"own"}


def test_main_text_leaves_out_what_is_around_an_article(odd_docs):
    page = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body><header>Site</header><nav><ul><li><a href=x>Home</a></ul></nav>
    <div class="content"><h1>Title &amp; more</h1><p>First,&nbsp; long <b>bold
    text</b>, with commas, and more of it.<p>Second &lt;one&gt;<br>here.</p><div class="advert">Buy!</div><aside>Side</aside><form>Mail: <input></form><p>End.</p></div>
    <div class="comments"><p>Great, great, great, great, great, great, great, great, great, great, great article, thanks!</p></div><footer>&copy; us</footer>"""
    assert main_text(page) == "Title & more\nFirst, long bold text, with commas, and more of it.\nSecond <one> here.\nEnd."
    assert main_text(None) == main_text("") == main_text("<nav>only</nav>") == "" and main_text("plain text") == "plain text"
    assert with_main_text(odd_docs.withColumnRenamed("text", "html")).filter("text is null").count() == 0


def test_main_text_keeps_wrappers_around_an_article():
    text = "A long paragraph, with commas, of the article itself, and some more."
    comments = f"<div class='comments'><article><p>{'Well, ' * 90}</article></div>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='site has-sidebar'", "div class='page no-comments'", "form id=aspnetForm"):
        end = f"</{wrapper.split()[0]}>"
        for inner in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<div><p>{text}</p><p>{text}</p></div>"):
            page = f"<{wrapper}><div class=sidebar><p>Side, side</div>{inner}<form>Mail: <input></form>{end}"
            assert set(main_text(page).split("\n")) == {text}
            if "<div>" not in inner:
                assert main_text(page.replace(end, comments + end)) == main_text(page + comments) == text


def test_main_text_keeps_what_belongs_to_an_article_beside_its_container():
    body, short = "Many, many, words, of, the, body, " * 3 + "end.", "word " * 79 + "last."
    page = f"""<div><h1>Headline</h1><p>A lead paragraph.</p><a href=x>Home</a> | <a href=y>About us</a><div><p>{body}</p></div>
    By <b>someone</b><ul><li><a href=z>More</a></ul><section><p>{short}</p></section><div><p>Tiny</p></div></div>"""
    assert main_text(page) == f"Headline\nA lead paragraph.\n{body}\nBy someone\n{short}"


def test_main_text_keeps_the_headline_in_an_articles_own_header():
    body = "<p>" + "Some text, and more of it. " * 9 + "</p>"
    for header in ("<header><h1>Headline</h1></header>", '<div class="article-header"><h1>Headline</h1></div>'):
        lines = main_text(f"<header>Site</header><article>{header}{body}<footer>Foot</footer></article>").split("\n")
        assert lines[0] == "Headline" and len(lines) == 2


def test_main_text_of_broken_pages_in_time_that_follows_their_length():
    for markup in ("<div>", "<p><table>", "<li><b>", "</div>", "<a "):
        assert main_text("<p>Some text, here.</p>" + markup * 50_000) == "Some text, here."
    assert main_text("<p>3 < 4</p>and 4 < 5 <a hre") == "3 < 4\nand 4 < 5"


def test_personal_data(odd_docs, no_docs):
    text = "Mail a.b@c.de or @x, 1.2.3.4 not 300.1.1.1, card 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 010-9999."
    assert [(kind, text[a:b]) for a, kind, b in strict_spans(text)] == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert redacted("x a@b.c y", "email:2:7") == "x [email] y"
    assert judge()[0].trees
    assert with_personal_data(odd_docs).filter("spans is null").count() == 0
    assert with_personal_data(no_docs).count() == with_main_text(no_docs.withColumnRenamed("text", "html")).count() == 0


def test_accepted_proposals_equal_a_comparison_of_all_pairs():
    """The texts are made up of random pieces that look like personal data."""
    rnd = random.Random(4)
    pieces = ["call 555 123 4567 ", "a@b.com ", "token=abcd1234efgh5678ijkl ", "10.0.0.1 ", "name (at) site (dot) com ", "order 12345678 ", "4111 1111 1111 1111", "9", "key: abc-123-def-456-ghi/"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(60))) for _ in range(300)] + [None, ""]
    trees, threshold = judge()
    for text, (strict, found) in zip(texts, find_spans(texts, trees, threshold), strict=True):
        free = [s for s in proposed_spans(text or "") if not any(a < s[2] and s[0] < b for a, _, b in strict)]
        taken = []
        for odds, s in sorted(((trees.odds(np.array([features(text, *s)]))[0], s) for s in free), key=lambda x: -x[0]):
            if odds >= threshold and not any(a < s[2] and s[0] < b for a, _, b in taken):
                taken.append(s)
        assert sorted(found) == sorted(strict + taken)


def test_personal_data_of_a_long_log():
    line = "2024-01-02 10.0.0.1 GET /a/b/c1234567890abcdef user=a@b.com id 12345678 tel 555-123-4567 \n"
    ((strict, found),) = find_spans([line * 20_000], *judge())
    assert len(strict) == 2 * 20_000 and len(found) % 20_000 == 0 and len(found) > len(strict)


def test_personal_data_proposals_need_context(spark):
    docs = spark.createDataFrame([(1, 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'), (2, "order 20481234567 of 2024-01-12"), (3, "call 555-123-4567 today")], "doc_id int, text string")
    kinds = {r.doc_id: r.spans.split(":")[0] for r in with_personal_data(docs).collect()}
    assert kinds == {1: "credential", 2: "", 3: "contact"}
