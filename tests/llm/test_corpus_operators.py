"""Corpus operators on small rows that the tests build: odd input, round trips and brute-force results."""

import os
import random
from collections import Counter
from math import log
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import bpe, line_dedup, near_dups, packing, quality_model, quality_rules, token_files, toxicity
from tidewater.llm.tokens import WordEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, row string, `group` long, score double"
GOOD = "the river runs past an old mill and a quiet field where the road turns to the hills near town"
# invented junk: words with symbols stuck to them
JUNK = "buy### now$$$ cheap*** deal%%% click### here&&& win*** big$$$ money%%% fast&&&"


def sentence(seed: int, n: int = 60) -> str:
    words = (GOOD + " bread stone green light paper window garden summer winter letter music horse").split()
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Good, junk and odd documents: null and empty texts, one word, repeated rows, a null id, one long text."""
    rows = [(i, sentence(i), "en", "r", 1, 0.5) for i in range(40)]
    rows += [(100 + i, " ".join(random.Random(i).choices(JUNK.split(), k=70)), "en", "r", 1, 0.5) for i in range(20)]
    rows += [(200, None, None, None, None, None), (201, "", "en", "r", 1, 0.5), (202, "word", "en", "r", 1, 0.5),
             (203, sentence(0), "en", "r", 1, 0.5), (203, sentence(0), "en", "r", 1, 0.5), (None, "no id here", "en", "r", 1, 0.5),
             (204, sentence(999, 9000), "en", "r", 1, 0.5), (205, " \n\t ", "en", "r", 1, 0.5)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 1) for i in range(20)] + [(202, None, None), (None, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_toxicity_separates_held_out_words(spark, labels):
    # invented insults: one stem with changing endings
    rows = [(i, sentence(i) + (f" grobnak{'aeiou'[i % 5]}{i % 7}x" if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([(i, t.replace("0", "b").replace("1", "c")) for i, t in rows], "doc_id long, text string")
    marked = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(250)], "doc_id long, toxic int")
    score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, marked), spark)
    found = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert min(found[i] for i in range(250, 300) if i % 3 == 0) > max(found[i] for i in range(250, 300) if i % 3)


def test_filters_keep_columns_and_survive_odd_rows(spark, docs, labels):
    for keep in (toxicity.drop_toxic, quality_model.keep_good):
        kept = keep(docs, labels)
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.collect()}
        assert set(range(40)) <= ids and not ids & set(range(100, 120))
        assert keep(docs.limit(0), labels).count() == 0
        assert keep(docs, labels.limit(0)).count() in (0, docs.count())


def test_isotonic_curve_rises():
    raw = np.array([0.1, 0.2, 0.3, 0.4, 0.5, 0.6])
    at, p = quality_model.isotonic(raw, np.array([0, 1, 0, 1, 1, 1.0]))
    assert (np.diff(at) > 0).all() and (np.diff(p) >= 0).all() and len(at) < 6


def test_rule_counts_by_hand():
    text = "a b c a b c\nx *y*\n\nx *y*\n é"
    assert quality_rules.rule_counts(text.encode()) == (11, 15, 4, 1, 6)
    assert quality_rules.rule_counts(b"") == (0, 0, 0, 0, 0)


def test_quality_rules_judge_every_row(docs, labels):
    verdict = quality_rules.judge(docs, quality_rules.fit_classifier(docs, labels)).collect()
    assert len(verdict) == docs.count()
    kept = {r.doc_id for r in verdict if r.kept}
    assert set(range(40)) <= kept and not kept & {*range(100, 120), 200, 201, 202, 205}


def test_line_dedup_keeps_first_passage(spark):
    passage = sentence(1, 80)
    rows = [(1, f"own start\n{passage}\nown end"), (2, f"{passage}\nother"), (3, None), (4, ""), (5, "short\nshort"), (2, f"{passage}\nother")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "other", 3: None, 4: "", 5: "short\nshort"}


def test_line_dedup_removes_passages_of_short_lines(spark):
    r, rows, expected = random.Random(5), [], {}
    for n in range(3, 11):
        passage = "\n".join(sentence(1000 * n + i, 15) for i in range(n))
        for copy in range(6):
            above, below = ([sentence(r.randrange(10 ** 6, 10 ** 9), 8) for _ in range(r.randrange(1, 4))] for _ in range(2))
            rows.append((10 * n + copy, "\n".join([*above, passage, *below])))
            expected[10 * n + copy] = "\n".join([*above, *below]) if copy else rows[-1][1]
    found = line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {x.doc_id: x.text for x in found.collect()} == expected


def test_line_dedup_keeps_common_lines_in_new_order(spark):
    lines = [sentence(i, 12) for i in range(8)]
    rows = [(1, "\n\n".join(lines)), (2, "\n\n".join(lines[::-1])), (3, "\n\n".join(lines))]
    found = line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc_id: x.text for x in found.collect()} == {1: rows[0][1], 2: rows[1][1], 3: ""}


def test_pipeline_drops_copies_that_line_dedup_empties(spark):
    text = "\n".join(sentence(i, 50 if i % 3 == 0 else 6) for i in range(9))
    rows = [(1, text), (2, text), (3, text + "\n"), (4, sentence(99)), (5, None), (6, " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.line_dedup(spark, docs, "")
    assert {r.doc_id: r.text for r in found.collect()} == {1: text, 4: rows[3][1]}


def test_line_dedup_odd_rows(docs):
    assert line_dedup.remove_repeated_chunks(docs).columns == docs.columns
    assert line_dedup.remove_repeated_chunks(docs).count() == docs.count()
    assert line_dedup.remove_repeated_chunks(docs.limit(0)).count() == 0


def brute_components(texts: dict[int, str], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.encode().lower().split()
        w = min(width, len(words))
        sets[i] = {tuple(words[j:j + w]) for j in range(len(words) - w + 1)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_brute_force(spark):
    r, texts = random.Random(3), {}
    for i in range(60):
        words = sentence(i % 6, 90).split()
        for _ in range(r.choice([0, 1, 3, 6, 12])):
            words[r.randrange(90)] = f"new{r.randrange(1000)}"
        texts[i] = " ".join(words)
    texts |= {100: "", 101: " ", 102: "One", 103: "one"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {x.doc_id: x.component_id for x in near_dups.near_duplicates(docs, width=2).collect()}
    assert found == brute_components(texts, 2, 80)


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(3)
    for size in (3, 40, 300, 5000):
        a = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 10:], rng.integers(0, 2 ** 63, size // 10, dtype=np.uint64)])
        bits = np.bitwise_count(near_dups.parity_sketch(a) ^ near_dups.parity_sketch(b)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_connected_joins_chains_and_stars(spark):
    chain, star = [(i, i + 1) for i in range(20)], [(500, i) for i in (*range(400, 450), *range(600, 650))]
    rows = chain + star + [(7, 7), (901, 900), (901, 900)]
    found = {r.node: r.root for r in near_dups.connected(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 400 for i in (*range(401, 450), 500, *range(600, 650))}, 901: 900}
    assert near_dups.connected(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_near_duplicates_in_one_large_group(spark):
    """Most rows are copies of one text, whole or with one new word, and some have no id."""
    base = sentence(1, 80).split()
    texts = [" ".join(base)] * 300 + [" ".join(base[:i % 80] + [f"new{i}"] + base[i % 80 + 1:]) for i in range(300)]
    texts += [sentence(50 + i, 80) for i in range(50)]
    rows = [(None if i in (3, 620) else i, t) for i, t in enumerate(texts)]
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert len(found) == 650 and len({r.group for r in found}) == 51
    assert all(r.component_id == (0 if r.doc_id < 600 else r.doc_id) for r in found if r.doc_id is not None)


def test_drop_near_duplicates_odd_rows(docs):
    kept = near_dups.drop_near_duplicates(docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns
    assert ids[0] == 1 and 203 not in ids and ids[200] == ids[201] == ids[205] == 1
    assert near_dups.drop_near_duplicates(docs.limit(0)).count() == 0


def expected_ids(text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_packing_covers_every_token_once(docs):
    pieces = packing.pack_documents(docs.filter("doc_id != 203"), tokenizer_path("word_bpe_49k.json"), capacity=256).collect()
    texts = {r.doc_id: r.text for r in docs.filter("doc_id != 203").collect()}
    joined, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        joined[p.doc_id] = joined.get(p.doc_id, b"") + bytes(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert joined == {i: expected_ids(t).tobytes() for i, t in texts.items()}
    room = 0
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 256
        room += 256 - end
    assert room < 0.05 * sum(p.length for p in pieces) + 256
    assert packing.pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), path)
    read = sorted(token_files.read_records(spark, path).collect(), key=lambda r: (r.file, r.position))
    ids = [r.doc_id for r in read]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(ids) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(bytes(r.ids) == expected_ids(texts[r.doc_id]).tobytes() for r in read)
    index = spark.read.parquet(os.path.join(path, "index")).filter("doc_id = 5").first()
    with open(os.path.join(path, "records", index.file), "rb") as f:
        f.seek(index.position)
        assert token_files.unframe(f.read(index.size))[0] == 5


def test_damaged_record_is_noticed():
    record = token_files.frame(7, np.arange(5, dtype="<u4").tobytes())
    assert token_files.unframe(record + b"\n")[:2] == (7, np.arange(5, dtype="<u4").tobytes())
    with pytest.raises(ValueError):
        token_files.unframe(record[:20] + bytes([record[20] ^ 1]) + record[21:] + b"\n")


def test_bpe_automaton_equals_tokenizers():
    path = tokenizer_path("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        automaton = bpe.TokenAutomaton(f.read())
    r = random.Random(2)
    parts = ["a", "aa", "the", " ", "  ", "\n", "'s", "é", "ing", "1", "!!", "=", "<|endoftext|>", "日", "́", "\x1c", " ", "😀"]
    for text in ["", "a" * 3000, *("".join(r.choices(parts, k=r.randrange(25))) for _ in range(3000))]:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(automaton.encode(text), "<u4").tolist() == ids
        assert automaton.decode(automaton.encode(text)) == reference.decode(ids, skip_special_tokens=False)


def test_bpe_odd_rows(docs):
    found = bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(found) == docs.count() and all(r.decoded == texts[r.doc_id] for r in found)


def test_new_words_are_encoded_together():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        words = WordEncoder(f.read())
    calls = []
    words.tokenizer = Mock(wraps=words.tokenizer)
    text = "It's an Ångström, naïve ǅ e\u0301t\u00e9 <|endoftext|>x 4660 ﬁ ... lantern"
    for t in (text, text + " new", "odd\u00a0space \x1c here", "", " \n"):
        calls.append(words.tokenizer.encode_batch_fast.call_count)
        plain = words.tokenizer.encode(t, add_special_tokens=False).ids
        assert words.encode(t.encode()) == np.array([*plain, 2], "<u4").tobytes()
    assert calls[:3] == [0, 1, 2]


def test_plain_words_are_cut_without_the_library():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        words = WordEncoder(f.read())
    plain = "It's THE Élan we'LL 'tis don't x2y34 naïve,straße ... ÀÿÖ!? a'b rock'n'roll 'S 'Re ÍÀ5 $%% lanterns"
    mixed = plain + " ½ ªº <|ENDOFTEXT|> <|endoftext|>. ÷3 İx \x7f \x01a ﬁ e\u0301 漢字! Kelvin\u212a"
    expected = [np.array([*words.tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes() for t in (plain, mixed)]
    words.tokenizer = Mock(wraps=words.tokenizer)
    assert words.encode(plain.encode()) == expected[0]
    assert not words.tokenizer.encode_batch_fast.called
    assert words.encode(mixed.encode()) == expected[1]


def test_texts_are_encoded_together():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        words = WordEncoder(f.read())
    found = ["  The lantern's light, 42 times\n", "", "light 漢字 the Lantern; a harbour keeps seven boats", " \t ", "漢字 <|endoftext|> The\x0b\x0clight"]
    expected = [np.array([*words.tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes() for t in found]
    words.merges, words.tokenizer = Mock(wraps=words.merges), Mock(wraps=words.tokenizer)
    assert words.encode_all(pa.array(["cut off", *found]).slice(1)) == expected
    assert words.merges.encode_batch_fast.call_count == words.tokenizer.encode_batch_fast.call_count == 1
    assert words.encode_all(pa.array([], pa.string())) == []
