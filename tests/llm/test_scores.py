"""The operators that score texts: quality, language, toxicity and rules."""

import random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from kinnis.llm import char_model, language_id, quality_classifier, quality_rules, toxicity

WORDS = {"en": "the of and house water green light river stone over under quick brown".split(),
         "de": "der die und wasser grün licht fluss stein über schnell braun straße".split()}


def made_up_text(rng, lang, n=60):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)) + "."


@pytest.fixture()
def labelled(spark):
    """Made-up texts in two languages; bad ones are full of symbols and toxic ones hold an insult."""
    rng, docs, labels = random.Random(1), [], []
    for i in range(400):
        lang, bad, toxic = rng.choice(["en", "de"]), i % 4 == 0, i % 5 == 0
        text = made_up_text(rng, lang)
        if bad:
            text = " ".join(w + rng.choice(["###", "$$$"]) for w in text.split())
        if toxic:
            text += " you " + rng.choice(["scoundrel", "nitwit"])
        docs.append((i, text, lang))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_is_learned(labelled):
    docs, labels = labelled
    model = quality_classifier.fit(docs, labels.where("doc_id % 2 = 0"))
    scored = docs.where("doc_id % 2 = 1").select("doc_id", quality_classifier.quality_score("text", model).alias("p"))
    rows = scored.join(labels, "doc_id").collect()
    assert np.mean([(r["p"] >= 0.5) == (r["quality"] == 1) for r in rows]) > 0.95
    assert all(0 <= r["p"] <= 1 for r in rows)


def test_quality_of_odd_rows(odd_documents, no_documents, labelled):
    model = quality_classifier.fit(*labelled)
    scores = {r[0]: r[1] for r in odd_documents.select(
        "doc_id", quality_classifier.quality_score("text", model)).collect()}
    assert scores[2] == scores[3] and scores[1] == scores[7] and len(scores) == 7
    nothing = quality_classifier.fit(no_documents, labelled[1].limit(0))
    assert {r[0] for r in odd_documents.select(quality_classifier.quality_score("text", nothing)).collect()} == {0.5}


def test_documents_likelier_bad_than_good_go(spark, labelled, workdir, monkeypatch):
    labelled[1].write.parquet(f"{workdir}/labels.parquet")
    monkeypatch.setattr(quality_classifier, "quality_score", lambda text, model: text.cast("double"))
    docs = spark.createDataFrame([("0.1",), ("0.3",), ("0.49",), ("0.5",), ("0.9",)], "text string")
    monkeypatch.setattr(quality_classifier, "fit", lambda docs, labels: None)
    assert {r[0] for r in corpus_pipeline.keep_good_text(spark, docs, workdir).collect()} == {"0.5", "0.9"}


def test_language_is_found(labelled, odd_documents):
    docs, _ = labelled
    model = language_id.fit(docs.where("doc_id % 2 = 0"))
    rows = docs.where("doc_id % 2 = 1").select("lang", language_id.language_of("text", model).alias("f")).collect()
    assert np.mean([r["lang"] == r["f"]["lang_pred"] for r in rows]) > 0.98
    assert not any(r["f"]["rejected"] for r in rows)
    noise = language_id.identify(["xqzv kjwq zzxv qqkx wvzx jjqk " * 20], model)
    assert noise["rejected"][0]
    odd = {r[0]: r[1] for r in odd_documents.select("doc_id", language_id.language_of("text", model)).collect()}
    assert [odd[i]["lang_pred"] for i in (2, 3, 4, 5)] == ["und"] * 4 and odd[2]["score"] == 0


def test_gibberish_among_known_texts_is_rejected(spark):
    """Made-up texts, of which one in fifty is random letters under a language's name."""
    rng = random.Random(6)
    noise = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(60))
    rows = [(i, noise() if i % 50 == 0 else made_up_text(rng, lang), lang)
            for i in range(1000) for lang in [rng.choice(["en", "de"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify([r[1] for r in rows], language_id.fit(docs))
    assert found["rejected"].tolist() == [i % 50 == 0 for i in range(1000)]


def test_language_without_known_texts(no_documents):
    model = language_id.fit(no_documents)
    assert list(language_id.identify(["some text", None], model)["lang_pred"]) == ["und", "und"]


def test_character_model_is_a_distribution():
    codes, starts = char_model.grams(["the cat sat", "", "on the mat"])
    alone = np.concatenate([char_model.grams([t])[0] for t in ("the cat sat", "", "on the mat")])
    assert (codes == alone).all() and len(starts) == 3  # a text's 4-grams do not depend on its neighbours
    gram, n = np.unique(codes, return_counts=True)
    model = char_model.estimate(pd.DataFrame({"name": "x", "gram": gram, "n": n}))
    for context in (0, int(codes[5]) >> 6, 123_456):
        ends = np.arange(64, dtype=np.int32) + (context << 6)
        assert np.exp(model.log_probability(ends)).sum() == pytest.approx(1, abs=1e-4)


def test_toxicity_sees_through_disguises(labelled):
    docs, labels = labelled
    model = toxicity.fit(docs, labels)
    scorer = toxicity.Scorer(model.letters, model.lexicon)
    weight = toxicity.sigmoid
    score = lambda t: weight(np.array(scorer.evidence(t)) @ np.array(model.curve[:-1]) + model.curve[-1])
    # Made-up insults with swapped, repeated and spaced letters.
    for text in ("you n1tw1t", "you nitwiiiit", "you n i t w i t", "what a sc0undr3l", "n.i.t.w.i.t"):
        assert score(text) > 0.3, text
    assert score("the green house by the river") < 0.3 and score(None) == score("")


def test_toxicity_reads_words_across_spaces(labelled):
    docs, labels = labelled
    model = toxicity.fit(docs, labels)
    scorer = toxicity.Scorer(model.letters, model.lexicon)
    plain = scorer.evidence("you nitwit")[0]
    # Made-up insults: wholly letter-spaced texts, and words split into longer bits.
    for text in ("y o u n i t w i t", "o v e r y o u n 1 t w i t", "you nit wit", "you nitw it", "you scoun drel",
                 "a sc0un drel"):
        assert scorer.evidence(text)[0] > 0.5 * plain, text
    for text in ("a b c d e", "the n it", "1 2 3 4", "$ $ $ $ " * 5000, "0 0 1 1 " * 5000):
        assert scorer.evidence(text)[0] == 0, text[:20]


def test_short_words_with_double_letters_are_known():
    gram, n = np.unique(char_model.grams(["the class of an ass has a pass as it was"])[0], return_counts=True)
    letters = char_model.estimate(pd.DataFrame({"name": "x", "gram": gram, "n": n}))
    scorer = toxicity.Scorer(letters, {"ass ": 3.0})
    assert scorer.weight("ass") == 3.0 and scorer.weight("as") == 0
    assert scorer.evidence("a s s")[0] == 3.0


def test_rules_count_words_and_lines():
    text = "a b c\na b c\nx | y | z | w\nplain words here"
    words, chars, symbols, duplicates, repeats, failed, kept, removed, clean = quality_rules.judge(text)
    assert (words, chars, symbols, duplicates, repeats) == (16, 27, 3, 1, 6)
    assert failed and not kept and removed == 2 and clean == "a b c\nplain words here"


def brute_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_only_ascii_spaces_part_words():
    text = "\u00a0\n\u00a0\na\u2003b\x1cc\n \t\n \t"
    assert quality_rules.judge(text)[:4] == (3, 7, 0, 1)


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 15))]
        assert quality_rules.repeated_words(words) == brute_repeats(words)


def test_rules_on_odd_rows(odd_documents, no_documents):
    rows = {r[0]: r[1] for r in odd_documents.select("doc_id", quality_rules.clean("text")).collect()}
    assert rows[2]["n_words"] == rows[3]["n_words"] == rows[4]["n_words"] == 0 and not rows[2]["kept"]
    assert rows[6]["n_repeat_words"] == 30_000
    assert no_documents.select(quality_rules.clean("text")).count() == 0
