"""Each operator on small invented documents, against a plain version of the same rule."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripforge.llm import byte_bpe, language, near_duplicates, packing, personal_data, pseudo_likelihood, quality, substrings, token_files
from tripforge.llm.components import connected_components
from tripforge.llm.text import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row_key string"
WORDS = ["river", "stone", "lamp", "quiet", "morning", "paper", "green", "window", "seven", "tall", "market", "bread"]


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids; all made up."""
    passage, base = _prose(1, 70), _prose(2, 400)
    near = base.split()
    near[200] = "changed"
    texts = [
        _prose(3, 120), base, base.upper(), " ".join(near), _prose(4, 30) + " " + passage + "\n" + _prose(5, 20),
        passage + " " + _prose(6, 40), None, "", " \t\n", "one two", "x" * 5000, _prose(7, 6000), "the same " * 80,
        "a\nline here\nline here\n### $$$ | <b>", "one two", "naïve café — 日本語 don't  we'll go\x1c1", _prose(8, 49), _prose(8, 50), _prose(8, 50),
    ]
    out = [(i, text, "en" if i % 3 else None, f"s{i % 2}", "x", "y") for i, text in enumerate(texts)]
    return [*out, out[0], (None, base, None, None, None, None), (3, "another text with a used id", "en", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_byte_bpe_matches_tiktoken_and_decodes_to_the_text(docs, rows, no_docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    expected = []
    for doc_id, text, *_ in rows:
        ids = plain.encode_ordinary(text or "")
        digests = (hashlib.sha256(part).hexdigest() for part in (",".join(map(str, ids)).encode(), (text or "").encode()))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(str, map(tuple, byte_bpe.round_trip(docs, path).collect()))) == sorted(map(str, expected))
    assert byte_bpe.round_trip(no_docs, path).count() == 0


def _plain_ids(rows, end):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [(doc_id, text, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")) for doc_id, text, *_ in rows]


def test_token_files_hold_the_tokenizer_ids_in_order(docs, rows, no_docs, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    files = token_files.write_token_files(docs, os.path.join(scratch, "tokens"), path)
    got = [tuple(row) for row in token_files.read_token_files(files).orderBy("start").collect()]
    start, expected = 0, []
    for doc_id, _, ids in sorted(_plain_ids(rows, 1), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    assert token_files.read_token_files(token_files.write_token_files(no_docs, os.path.join(scratch, "none"), path)).count() == 0


def test_a_damaged_frame_is_noticed(tmp_path):
    import pyarrow as pa

    path = tmp_path / "tokens.zst"
    with open(path, "wb") as stream:
        writer = token_files.TokenFileWriter(stream)
        for i in range(3):
            writer.add(i, np.arange(50) * i)
        writer.close()
    data = bytearray(path.read_bytes())
    file = token_files.TokenFile(pa.BufferReader(bytes(data)))
    assert file.tokens(2).tolist() == [i * 2 for i in range(50)]
    data[10] ^= 1
    file = token_files.TokenFile(pa.BufferReader(bytes(data)))
    assert file.tokens(2).tolist() == [i * 2 for i in range(50)]
    with pytest.raises(Exception):
        file.tokens(0)


def test_packing_places_every_piece_without_gap_or_overlap(docs, rows, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    packed = packing.pack_documents(docs, path).collect()
    expected = [(doc_id, at, min(2048, len(ids) - at), zlib.crc32(ids[at:at + 2048].tobytes())) for doc_id, _, ids in _plain_ids(rows, 0) for at in range(0, len(ids), 2048)]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.start, r.length, r.ids_crc32)) for r in packed)
    by_sequence = {}
    for row in packed:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(no_docs, path).count() == 0


def test_lower_bound_never_exceeds_the_packing():
    rng = np.random.default_rng(3)
    for _ in range(30):
        lengths = rng.integers(1, 65, rng.integers(1, 200))
        bins, offsets, used = packing.best_fit_decreasing(lengths, 64)
        assert np.bincount(bins, lengths).max() <= 64
        assert packing.least_bins(np.bincount(lengths, minlength=65)) <= used <= len(lengths)


def test_groups_with_a_gap_exchange_pieces(spark):
    pieces = spark.range(900).selectExpr("id doc_id", "id row_key", "cast(0 as int) piece", "1 + pmod(hash(id), 900) length").selectExpr("*", "0L start", "0L ids_crc32")
    packed = packing.pack_pieces(pieces.withColumn("length", F.col("length").cast("long")), pieces_per_group=100)
    assert packed.select("doc_id").distinct().count() == packed.count() == 900
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048


def test_language_is_learned_from_words_and_letters(spark, no_docs):
    vocabulary = {"aa": ["brak", "trok", "kram", "drokk"], "bb": ["silia", "melia", "noelia", "riolia"]}
    rng = random.Random(5)
    made = [(i, " ".join(rng.choices(vocabulary[lang], k=20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language.train_language_model(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    assert model.predict("Brak TROK kram")[0] == "aa" and model.predict("salolia")[0] == "bb"
    assert model.predict(None) == model.predict("12 --") == ("und", 0.0)
    empty = language.train_language_model(no_docs)
    assert empty.predict("brak") == ("und", 0.0)
    assert language.identify_languages(no_docs, model, "doc_id").count() == 0


def test_quality_counts_match_a_plain_version(docs, rows, no_docs):
    got = quality.judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    expected = []
    for doc_id, text, *_ in rows:
        words, places = _words(text), {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i:i + 5]), []).append(i)
        repeated = {i + k for starts in places.values() if len(starts) > 1 for i in starts for k in range(5)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert quality.judge_quality(no_docs).count() == 0


def test_outliers_are_rejected_and_usual_texts_kept(spark):
    usual = [(i, _prose(i, 60 + i), "en", "s") for i in range(300)]
    odd = [(1000 + i, " ".join(word + "###" for word in _prose(i, 80).split()), "en", "s") for i in range(20)]
    judged = quality.judge_quality(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string"))
    assert {row.doc_id for row in judged.where("not kept").collect()} == set(range(1000, 1020))


def test_small_sources_are_judged_by_their_whole_language(spark):
    """Made-up junk from small sources, alone or in the majority there, next to a large source and a small language."""
    junk = lambda seed: " ".join(word + "###" for word in _prose(seed, 80).split())
    usual = [(i, _prose(i, 60 + i), "en", "large") for i in range(300)]
    small = [(400, junk(1), "en", "single"), *[(500 + i, junk(i), "en", "mostly junk") for i in range(8)], (600, _prose(7, 90), "en", "mostly junk")]
    other = [(700, junk(2), "xx", "only"), (701, _prose(8, 90), "xx", "only")]
    judged = quality.judge_quality(spark.createDataFrame(usual + small + other, "doc_id long, text string, lang string, source string"))
    assert {row.doc_id for row in judged.where("not kept").collect()} == {400, *range(500, 508), 700}


def _components(rows, percent=85):
    sets = {}
    for i, (_, text, *_) in enumerate(rows):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[j], group[i]
                group = {k: new if v == old else v for k, v in group.items()}
    least = {}
    for i, g in group.items():
        if rows[i][0] is not None:
            least[g] = min(least.get(g, 1 << 60), rows[i][0])
    return [(rows[i][0], len(sets[i]), least.get(group[i]) if sets[i] else rows[i][0]) for i in sets]


def test_near_duplicates_match_all_pairs(docs, rows, no_docs):
    got = near_duplicates.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _components(rows)))
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_the_corpus_keeps_one_of_texts_from_80_percent_on(spark):
    """Similarities between made-up texts of 396 shingles: each changed word, apart from others, takes five."""
    made = []
    for i, changes in enumerate([6, 7, 8, 9]):
        words = _prose(20 + i, 400).split()
        made.append((2 * i, " ".join(words)))
        for k in range(changes):
            words[20 + 30 * k] = f"new{k}"
        made.append((2 * i + 1, " ".join(words)))
    docs = spark.createDataFrame(made, "doc_id long, text string")
    kept = lambda percent: sorted(d for d, _, c in _components(made, percent) if d == c)
    assert kept(80) == [0, 2, 4, 6, 7] and kept(85) == [0, 2, 3, 4, 5, 6, 7]
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == kept(80)
    assert sorted(r.doc_id for r in near_duplicates.near_duplicates(docs, 85).where("kept").collect()) == kept(85)


def test_chains_of_near_copies_in_small_blocks(spark, monkeypatch):
    """Neighbours in the chain are linked, its ends are not; blocks of a few texts must still join all of it."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words, made = _prose(9, 600).split(), []
    for i in range(30):
        words[i * 18] = f"new{i}"
        made.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    assert [(r.doc_id, r.component_id) for r in found.orderBy("doc_id").collect()] == [(d, c) for d, _, c in _components(made)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id a", "id + 1 b").unionByName(spark.range(100, 103).selectExpr("100L a", "id b"))
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 103)}


def test_repeated_passages_match_a_plain_version(docs, rows, no_docs):
    got = substrings.remove_repeats(docs).select("doc_id", "text", "n_removed", "kept").collect()
    first = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 49 if doc_id is not None else 0):
            window = tuple(words[i:i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        words, gone = _words(text), set()
        for i in range(len(words) - 49 if doc_id is not None else 0):
            if first[tuple(words[i:i + 50])] < doc_id:
                gone |= set(range(i, i + 50))
        expected.append((doc_id, [word for i, word in enumerate(words) if i not in gone], len(gone)))
    assert sum(n > 0 for *_, n in expected) >= 3
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, _words(r.text), r.n_removed)) for r in got)
    assert substrings.remove_repeats(no_docs).count() == 0


def test_automaton_matches_all_runs():
    rng = random.Random(6)
    texts = [(i, [rng.randrange(3) for _ in range(60)]) for i in range(12)]
    automaton = substrings.SuffixAutomaton()
    for i, words in texts:
        automaton.add(i, words)
    for i, words in texts:
        earlier = {tuple(w[k:k + 6]) for j, w in texts if j < i for k in range(len(w) - 5)}
        covered = {k + n for k in range(len(words) - 5) if tuple(words[k:k + 6]) in earlier for n in range(6)}
        assert {k for low, high in automaton.repeated(i, words, 6) for k in range(low, high)} == covered


def test_personal_data_in_fixed_and_rewritten_formats(spark, no_docs):
    """All addresses and numbers are made up."""
    filler = [_prose(i, 12) for i in range(200)]
    made = [(i, f"{text} user{i}@mail.example and +1 (555) 010-{1000 + i} from 10.0.{i}.7 order {i * 7919}") for i, text in enumerate(filler)]
    table = spark.createDataFrame(made + [(900, None), (901, "")], "doc_id long, text string")
    detector = personal_data.train_detector(table)
    found = {row.doc_id: row for row in personal_data.find_personal_data(table, detector).collect()}
    assert (found[5].n_email, found[5].n_phone, found[5].n_ip, found[5].n_card) == (1, 1, 1, 0)
    assert found[900].spans == found[901].spans == ""
    rewritten = "write to jo.smith (at) mail.example today"
    assert personal_data.redact(rewritten, detector.added(rewritten, [])) == "write to <EMAIL> today"
    assert personal_data.find_personal_data(no_docs, personal_data.train_detector(no_docs)).count() == 0


def test_words_in_order_are_likelier_than_shuffled(spark, no_docs):
    order = [f"w{i}" for i in range(12)]
    made = [(i, " ".join((order * 12)[i % 12:])) for i in range(300)]
    table = spark.createDataFrame(made + [(900, None)], "doc_id long, text string")
    vocabulary = pseudo_likelihood.build_vocabulary(table)
    network = pseudo_likelihood.train_network(table, vocabulary)
    shuffled = (order * 12)[:]
    random.Random(1).shuffle(shuffled)
    probes = spark.createDataFrame([(0, " ".join(order * 12)), (1, " ".join(shuffled)), (2, None)], "doc_id long, text string")
    scores = {row.doc_id: row for row in pseudo_likelihood.score_documents(probes, vocabulary, network).collect()}
    assert scores[0].log_probability > scores[1].log_probability
    assert (scores[2].n_tokens, scores[2].log_probability, scores[2].mean_log_probability) == (0, 0.0, None)
    assert pseudo_likelihood.score_documents(no_docs, vocabulary, network).count() == 0


def test_rare_words_have_their_own_share_of_a_common_id(spark, monkeypatch):
    """Of made-up words with one id, a frequent one is likelier than a rarer one, and a word never seen comes last."""
    monkeypatch.setattr(pseudo_likelihood, "VOCABULARY", 5)
    same = [w for w in (f"rare{i}" for i in range(9000)) if zlib.crc32(w.encode()) % pseudo_likelihood.SHARED_IDS == 7][:3]
    text = "a b c d e " * 20 + f"{same[0]} " * 6 + f"{same[1]} " * 2
    vocabulary = pseudo_likelihood.build_vocabulary(spark.createDataFrame([(0, text)], "doc_id long, text string"))
    network = pseudo_likelihood.train_network(spark.createDataFrame([(0, text)], "doc_id long, text string"), vocabulary)
    probes = spark.createDataFrame(list(enumerate(same)), "doc_id long, text string")
    scores = {r.doc_id: r.log_probability for r in pseudo_likelihood.score_documents(probes, vocabulary, network).collect()}
    assert np.allclose([scores[0] - scores[1], scores[1] - scores[2]], np.log([6 / 2, 2 / 0.5]), atol=1e-5)


def test_every_place_is_trained_on_once():
    words = [f"w{i}".encode() for i in range(50)]
    ids = pseudo_likelihood.WordIds(words, np.ones(50 + pseudo_likelihood.SHARED_IDS))
    texts = [words[:n] for n in (0, 1, 7, 50)]
    taken = [i for turn in range(pseudo_likelihood.ROUNDS) for _, targets in pseudo_likelihood.examples(texts, ids, turn) for i in targets.tolist()]
    assert sorted(taken) == sorted(i for text in texts for i in ids.encode(text))


def test_the_context_decides_between_words_of_one_class():
    words = [f"w{i}".encode() for i in range(200)]
    ids = pseudo_likelihood.WordIds(words, np.r_[np.full(200, 1000.0), np.zeros(pseudo_likelihood.SHARED_IDS)])
    network = pseudo_likelihood.WindowNetwork(ids)
    for turn in [*range(pseudo_likelihood.ROUNDS)] * 20:
        for contexts, targets in pseudo_likelihood.examples([words * 10], ids, turn):
            network.step(contexts, targets)
    at = np.flatnonzero(ids.classes[1:200] == ids.classes[:199])
    at = at[(at > 2) & (at < 196)]
    contexts = at[:, None] + np.array(pseudo_likelihood.WINDOW)
    right, wrong = network.scorer()(contexts, at), network.scorer()(contexts, at + 1)
    assert len(at) > 100 and (right > wrong).mean() > 0.9
