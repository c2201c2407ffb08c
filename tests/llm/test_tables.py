"""The operators over whole tables: mixing, token files, packing, similarity, vectors, chats."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from kinnis.llm import chat_repair, embedding_dedup, mixing, ngram_join, packing, token_files, tokens
from kinnis.llm.components import components
from kinnis.llm.huffman import Codebook, code_lengths
from kinnis.llm.tokens import PieceEncoder


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 90), rng.choice(["a", "b", "c", "d", None])) for i in range(600)]
    rows += [(1000 + i, "w " * 50, "tiny") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    result, mix = mixing.mix(docs, block_words=64)
    source = {r[0]: r[2] for r in rows}
    taken, sizes, target = defaultdict(int), defaultdict(int), {}
    for r in result.collect():
        assert r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        sizes[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    # Weights 5, 2, 1, 5, 2, 1 in code-point order with null last; "tiny" stops at three times its size.
    assert target["tiny"] == 300 == 3 * sizes["tiny"]
    unit = (sum(sizes.values()) - 300) / 14
    assert [target[s] for s in ("a", "b", "c", "d", None)] == pytest.approx([5 * unit, 2 * unit, unit, 5 * unit, unit])
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mix.groupBy().sum("words").first()[0] == sum(taken.values())


def test_mix_of_odd_rows(odd_documents, no_documents):
    assert odd_documents.count() == mixing.mix(odd_documents)[0].count()
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mix(no_documents)[0].count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert (code_lengths(counts, 16) * counts).sum() == 132  # a Huffman tree built by hand
    assert code_lengths(counts, 3).max() == 3 and (2.0 ** -code_lengths(counts, 4)).sum() == 1


def test_codes_round_trip():
    rng = np.random.default_rng(2)
    for size in (0, 1, 63, 64, 65, 5000):
        ids = rng.zipf(1.3, size) % 500
        book = Codebook.of(*np.unique(np.append(ids, 3), return_counts=True))
        assert (book.decode(*book.encode(ids), size) == ids).all()


def test_pieces_encode_like_whole_texts(byte_tokenizer):
    rng = random.Random(4)
    parts = ["a", "B", "é", " ", " ", "  ", "\n", "'s", "1", "%", "foo", "́", ".", "\0", "İ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)]
    whole = Tokenizer.from_file(byte_tokenizer)
    for path in (byte_tokenizer, byte_tokenizer.replace("byte_bpe_50k", "word_bpe_49k")):
        whole = Tokenizer.from_file(path)
        for text, ids in zip(texts, PieceEncoder(path).encode_all(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_known_words_are_bounded_and_not_encoded_again(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 60)
    monkeypatch.setattr(tokens, "CALL_PIECES", 7)
    monkeypatch.setattr(tokens, "GROUP_CHARS", 150)
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["Über", "river", "x"]) + rng.choice("abcdefghijk") * rng.randint(0, 4)
                      + rng.choice(["", ".", "!?"]) for _ in range(9)) for _ in range(200)]
    for path in (byte_tokenizer, byte_tokenizer.replace("byte_bpe_50k", "word_bpe_49k")):
        whole, encoder = Tokenizer.from_file(path), PieceEncoder(path)
        for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text
            assert 0 < len(encoder.known[0]) <= 60
        encoder = PieceEncoder(path)
        first = list(encoder.encode_all(texts[:1]))
        monkeypatch.setattr(encoder, "_learn_words", None)
        assert list(encoder.encode_all(texts[:1])) == first


def test_token_files_round_trip(spark, odd_documents, no_documents, byte_tokenizer, workdir):
    token_files.write_token_files(odd_documents, f"{workdir}/a", byte_tokenizer, 2)
    whole, start = Tokenizer.from_file(byte_tokenizer), 0
    text = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for row in token_files.read_token_files(spark, f"{workdir}/a").orderBy("doc_id").collect():
        ids = whole.encode(text[row["doc_id"]], add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    token_files.write_token_files(no_documents, f"{workdir}/b", byte_tokenizer, 2)
    assert token_files.read_token_files(spark, f"{workdir}/b").count() == 0


def test_packing_is_tight_and_complete(spark, odd_documents, no_documents, byte_tokenizer):
    rows = packing.pack_documents(odd_documents, byte_tokenizer, 1, capacity=1000).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in groups.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
        assert sum(n for _, n in spans) <= 1000
    assert len(groups) == math.ceil(sum(r["length"] for r in rows) / 1000)
    assert {r["doc_id"] for r in rows} == set(range(1, 8))
    assert packing.pack_documents(no_documents, byte_tokenizer, 1).count() == 0


def test_crossover_keeps_every_item():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 700, 200).tolist()
    packing_ = packing.evolve(sizes, 1000, 1)
    assert sorted(i for g in packing_ for i in g) == list(range(200))
    child = packing.cross(packing.best_fit([], list(range(200)), sizes, 1000), packing_, sizes, 1000, rng)
    assert sorted(i for g in child for i in g) == list(range(200))
    assert all(sum(sizes[i] for i in g) <= 1000 for g in child)


def roots(ids, links):
    """Smallest id that each id reaches, by repeated relabelling."""
    root = {i: i for i in ids}
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    random.Random(1).shuffle(links)
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == roots({i for link in links for i in link}, links)


def test_similarity_join_matches_brute_force(spark, odd_documents, no_documents):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)  # shared by many texts that are otherwise different
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(3, 200)) + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} for i, t in rows for w in [t.split()]}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = ngram_join.similarity_join(spark.createDataFrame(rows, "doc_id long, text string"), 4, "0.85").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == roots(sets, links)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)

    odd = {r["doc_id"]: r for r in ngram_join.similarity_join(odd_documents).collect()}
    assert odd[7]["component_id"] == 1 and odd[2]["component_id"] == 2 and odd[3]["n_shingles"] == 0
    assert ngram_join.one_per_group(odd_documents).count() == 6
    assert ngram_join.similarity_join(no_documents).count() == 0


def test_similarity_join_of_one_large_group(spark):
    """Copies that differ more and more from one text lie on both sides of the threshold."""
    rng = random.Random(12)
    base = [f"w{rng.randrange(900)}" for _ in range(160)]
    rows = []
    for i in range(240):
        copy = base[:rng.randint(140, 160)]
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(900)}"
        rows.append((i, " ".join(copy)))
    sets = {i: {tuple(w[k:k + 4]) for k in range(len(w) - 3)} for i, t in rows for w in [t.split()]}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = roots(sets, links)
    assert 1 < len(set(expected.values())) < 200
    found = ngram_join.similarity_join(spark.createDataFrame(rows, "doc_id long, text string"), 4, "0.85").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_copies_below_the_threshold_do_not_ask_each_other(spark):
    """Copies of one text, each changed at four places of its own, share only the rare shingles of that text."""
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(40):
        copy = list(base)
        for place in range(4):
            copy[5 + i % 30 + 35 * place] = f"x{i}p{place}"
        rows.append((i, " ".join(copy)))
    documents, limit = spark.createDataFrame(rows, "doc_id long, text string"), Fraction("0.85")
    _, common = ngram_join.shingle_sets(documents, 4)
    rare = ngram_join.rare_shingles(documents, common, 4, limit)
    alone = documents.selectExpr("doc_id id", "doc_id component", "1L members")
    assert ngram_join.asked_groups(rare, alone, limit).count() == 0


def test_copies_with_many_changes_ask_no_copies_with_few(spark):
    """A text whose rarest shingles are its own is compared with none of the many texts that share the later ones."""
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(40):
        copy = list(base)
        for place in range(2 if i < 20 else 4):
            copy[5 + i % 30 + 35 * place] = f"x{i}p{place}"
        rows.append((i, " ".join(copy)))
    documents, limit = spark.createDataFrame(rows, "doc_id long, text string"), Fraction("0.85")
    _, common = ngram_join.shingle_sets(documents, 4)
    rare = ngram_join.rare_shingles(documents, common, 4, limit)
    alone = documents.selectExpr("doc_id id", "doc_id component", "1L members")
    asked = ngram_join.asked_groups(rare, alone, limit)
    assert asked.where("a >= 20 or component >= 20").count() == 0


def test_similarity_join_of_short_texts_that_resemble_no_leader(spark):
    """Of many copies of a short text, each changed at one word, only those changed at the same word link."""
    rng = random.Random(21)
    rows, sets = [], {}
    for family in range(12):
        base = [f"f{family}w{i}" for i in range(53)]
        places = rng.sample(range(4, 49), 40)
        for place in [*places, places[-1]]:  # the last two are changed at the same place
            copy = list(base)
            copy[place] = f"x{len(rows)}"
            sets[len(rows)] = {tuple(copy[k:k + 4]) for k in range(50)}
            rows.append((len(rows), " ".join(copy)))
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(links) == 12
    found = ngram_join.similarity_join(spark.createDataFrame(rows, "doc_id long, text string"), 4, "0.85").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == roots(sets, links)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows, near = [], rng.standard_normal(16)
    for i in range(160):
        center = near if i % 2 else rng.standard_normal(16)
        rows.append((i, (center + 0.04 * rng.standard_normal(16)).tolist(), i % 3))
    rows += [(200, rows[1][1], 1), (201, [0.0] * 16, 1), (202, None, 1), (203, [float("nan")] * 16, 1),
             (204, rows[1][1], None), (205, [None] * 16, 1), (206, [], 1)]
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, l in rows if i <= 200}
    label = {i: l for i, _, l in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    assert all(found[i]["n_links"] <= count[i] for i in found)
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * 2 * len(links)
    assert {i: found[i]["component_id"] for i in unit} == roots(unit, links)
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(201, 207))


def cheapest(roles, state=chat_repair.START):
    """Cost of the best repair, by trying every choice."""
    if not roles:
        return 0.0
    costs = chat_repair.role_costs(roles[0])
    return min(step + costs[new] + cheapest(roles[1:], new)
               for (at, new), (step, _) in chat_repair.STEPS.items() if at == state)


def test_chat_repairs_are_cheapest():
    rng = random.Random(2)
    for _ in range(60):
        roles = rng.choices(["system", "user", "assistant", "tool", None], k=rng.randint(1, 6))
        assert min(chat_repair.paths(roles, chat_repair.START)[0].values()) == cheapest(roles)
        cut = rng.randint(0, len(roles))
        parts = [part for part in (roles[:cut], roles[cut:]) if part]
        assert chat_repair.chain([chat_repair.chunk_costs(p) for p in parts])[-1] in range(3)


def test_chats_are_rendered(spark, monkeypatch):
    # Made-up turns that break the order of roles.
    rows = [(1, 0, "assistant", "Hello"), (1, 1, "user", "Hi <|im_end|>"), (1, 2, "user", "there"),
            (1, 2, "user", "there"), (2, 0, None, None), (2, 5000, "assistant", "late"), (3, None, "user", "x")]
    out = defaultdict(str)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat_repair.repair_chats(table).orderBy("conv_id", "position").collect():
        out[r["conv_id"]] += r["rendered"]
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert out[1] == turn("user", "") + turn("assistant", "Hello") + turn("user", "Hi < |im_end|>\n\nthere")
    assert out[2] == turn("user", "") + turn("assistant", "late")
    assert out[3] == turn("user", "x")
    assert chat_repair.repair_chats(table.limit(0)).count() == 0


def test_turns_without_a_conversation_stay(spark):
    # Made-up turns.
    rows = [(None, 1, "assistant", "b"), (None, 0, "user", "a"), (1, 0, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["position"], r["turn"], r["repair"]) for r in chat_repair.repair_chats(table).collect()}
    assert found == {(None, 0, 0, "keep"), (None, 1, 1, "keep"), (1, 0, 0, "keep")}


def test_no_chunk_of_turns_is_too_long(spark, monkeypatch):
    """Made-up conversations whose turns have no number, or all the same one."""
    rows = [(conv, turn, ("user", "assistant")[i % 2], f"{i:03}") for conv, turn in ((1, None), (2, 7)) for i in range(90)]
    table = spark.createDataFrame(rows + rows, "conv_id long, turn long, role string, text string")
    columns = ["conv_id", "position", "turn", "role", "repair", "rendered"]
    whole = sorted(chat_repair.repair_chats(table).select(*columns).collect(), key=lambda r: r[:2])
    chunks, write = [], chat_repair.materialize

    def watched(df, label):
        out = write(df, label)
        if "turns" in out.columns:
            chunks.extend(len(r["turns"]) for r in out.collect())
        return out

    monkeypatch.setattr(chat_repair, "materialize", watched)
    monkeypatch.setattr(chat_repair, "CHUNK_TURNS", 8)
    assert sorted(chat_repair.repair_chats(table).select(*columns).collect(), key=lambda r: r[:2]) == whole
    assert len(whole) == sum(chunks) == 180 and max(chunks) <= 8
    assert [r["position"] for r in whole] == [*range(90)] * 2
