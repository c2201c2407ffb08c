import random
from collections import Counter

from kinnis.llm import spelling_variants as variants


def near(a, b):
    """Whether one edit makes the words equal, tried out edit by edit."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, least_chars=6, least_count=5, times=5):
    known = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= least_chars and n >= least_count}
    form, n_near = {}, {}
    for word, n in known.items():
        others = sorted((o for o in known if o != word and near(o, word)), key=lambda o: (-known[o], o))
        n_near[word] = len(others)
        form[word] = others[0] if others and known[others[0]] >= times * n else None

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, n_near[w], known.get(form[w])) for w, n in known.items()}


def found(spark, words, **options):
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    rows = variants.spelling_variants(frame, **options).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def made_up_words(seed, count, letters="abcé", sizes=(4, 7)):
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(*sizes))) for _ in range(count)]
    return [w for w in words for _ in range(int(rng.paretovariate(0.7)) % 200)]


def test_same_as_brute_force(spark):
    words = made_up_words(1, 400)
    assert found(spark, words, least_chars=5, least_count=2) == brute_force(words, 5, 2)


def test_crowded_paths_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK", 20)
    monkeypatch.setattr(variants, "VISITORS", 30)
    words = made_up_words(2, 500, letters="abcdefgh")
    assert found(spark, words, least_chars=4, least_count=1, times=2) == brute_force(words, 4, 1, 2)


def test_forms_are_followed_to_the_last(spark):
    words = ["lantern"] * 200 + ["lanterns"] * 40 + ["lanternsk"] * 8 + ["other", None, ""]
    rows = {r[0]: r for r in found(spark, words)}
    assert rows["lanternsk"][1:3] == ("lanterns", "lantern") and rows["lantern"][1:3] == (None, "lantern")
    assert set(rows) == {"lantern", "lanterns", "lanternsk"}


def test_no_words(spark, no_documents, odd_documents):
    assert found(spark, []) == set()
    assert variants.document_words(no_documents).isEmpty()
    words = {r["word"] for r in variants.document_words(odd_documents).collect()}
    assert {"the", "cat", "word"} <= words and not any(w != w.lower() for w in words)


def test_only_ascii_capitals_become_small(spark):
    texts = spark.createDataFrame([(1, "ÄPFEL Straße3ABC, É")], "doc_id long, text string")
    assert [r["word"] for r in variants.document_words(texts).collect()] == ["Äpfel", "straße", "abc", "É"]
