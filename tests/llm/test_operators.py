"""The corpus operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firstlight.llm import (
    encoding,
    exact_copies,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    text,
    token_files,
    url_filter,
)
from firstlight.llm.queries import tokenizer_file
from firstlight.llm.text import Texts, saved

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string"
WORDS = re.compile("[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """``n`` made-up words."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, 6)) for _ in range(n))


def edited(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = f"edit{p}"
    return " ".join(words)


BASE, OTHER = prose(1, 200), prose(2, 90)
# Texts made up for these tests: copies, near copies, shared passages, data that looks personal, empty and null.
TEXTS = [
    BASE,
    "\t" + BASE.replace(" ", "\n", 3),
    edited(BASE, 50),
    edited(BASE, 50, 120, 160),
    edited(BASE, *range(0, 200, 9)),
    OTHER + "\n" + " ".join(BASE.split()[30:70]),
    OTHER,
    "again and again " * 30,
    "a b",
    "A B",
    "",
    None,
    " \n ",
    "mail x.y@mail.example.com or +1 (017) 555-7713 from 10.0.0.7 with 4111 1111 1111 1111 é@ 300.1.1.1",
    "é Released under the MIT License. All rights\nreserved. CC-BY cc by General Public  License",
    "line\nline\n\nline x\nline",
    prose(3, 5000),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None, "x") for i, t in enumerate(TEXTS)]
    return saved(spark.createDataFrame([*rows, rows[3], (None, "a b", None, None, None, None)], SCHEMA), "test-documents")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures(documents, empty):
    got = by_id(quality.judge_documents(documents))
    for i, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k for j, w in enumerate(windows) if often[w] > 1 for k in range(j, j + 5)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        want = [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)]
        assert [got[i][m] for m in quality.MEASURES] == want
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.judge_documents(empty).count() == 0 and quality.keep_good_documents(empty).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    # Made-up bytes with words and lines longer than several pieces.
    raw = np.frombuffer(("é word " * 9 + "x" * 50 + "\n" + "a line that comes again and again\n" * 3 + "é word").encode(), np.uint8)
    texts = Texts(raw, np.array([0, 20, 20, len(raw)]))
    whole, measured = texts.words(), quality.measure(texts)
    monkeypatch.setattr("firstlight.llm.text.SLICE_BYTES", 7)
    pieces_, again = texts.words(), quality.measure(texts)
    assert (whole.hashes == pieces_.hashes).all() and (whole.starts == pieces_.starts).all()
    assert all((measured[m] == again[m]).all() for m in quality.MEASURES) and measured["n_dup_lines"].tolist() == [0, 0, 2]


def test_measuring_takes_little_memory():
    raw = np.frombuffer(prose(4, 300_000).encode(), np.uint8)
    text._powers.cache_clear()
    tracemalloc.start()
    try:
        quality.measure(Texts(raw, np.array([0, len(raw)])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * len(raw)


def test_good_documents_are_found_by_a_column_in_capitals(spark):
    rows = spark.createDataFrame([(1, BASE, "h"), (2, "x", "h"), (3, BASE, "h")], "doc_id bigint, TEXT string, source string")
    kept = quality.keep_good_documents(rows)
    assert kept.columns == rows.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_a_bad_host_takes_its_documents_with_it(spark):
    rows = [(i, "x" if i % 10 else BASE, None, "bad", 1, "") for i in range(100)] + [(100 + i, BASE, None, f"h{i}", 1, "") for i in range(30)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert {r["source"] for r in kept.collect()} == {f"h{i}" for i in range(30)}


def test_exact_copies(documents, empty):
    got = by_id(exact_copies.copy_groups(documents))
    norm = lambda t: re.sub("[\x20\x09-\x0D]+", " ", t or "")
    for i, text in enumerate(TEXTS):
        same = [j for j, t in enumerate(TEXTS) if norm(t) == norm(text)]
        assert got[i]["keep_id"] == min(same) and got[i]["kept"] == (i == min(same))
        assert got[i]["text_sha256"] == hashlib.sha256(norm(text).encode()).hexdigest()
    left = exact_copies.drop_copies(documents)
    assert left.columns == documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({r["keep_id"] for r in got.values()})
    assert exact_copies.copy_groups(empty).count() == exact_copies.drop_copies(empty).count() == 0


def test_token_files_and_packing(documents, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    once = documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    read, at = by_id(token_files.token_table(once, path)), 0
    packed = packing.pack_documents(once, path, length=256).collect()
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
        assert tuple(read[i])[1:] == (at, len(ids) + 1, crc([*ids, 2]))
        at += len(ids) + 1
        mine = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["ids_crc32"] for r in mine] == [crc([*ids, 1][r["start"] : r["start"] + r["length"]]) for r in mine]
        assert sum(r["length"] for r in mine) == len(ids) + 1
    for s in {r["sequence_id"] for r in packed}:
        end = 0
        for r in sorted((r for r in packed if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256
    assert token_files.token_table(empty, path).count() == packing.pack_documents(empty, path).count() == 0


def test_chunks_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    path = tokenizer_file()
    tokenizer, encode = Tokenizer.from_file(path), encoding.byte_level_encoder(path)
    # Made-up texts with underscores beside marks, and with the name of a special token.
    texts = ["an _foo_. b", "call foo_( x_, y__) _", "a <|endoftext|> b", "a<|endoftext|>", "a  <|endoftext|>  b ", "<|endoftext|>, c"]
    ids, counts = encode(texts)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_sequences_are_read_without_a_copy(documents, scratch):
    files = token_files.write_token_files(documents, tokenizer_file(), f"file://{scratch}/tokens", length=64)
    file = token_files.TokenFile(files.orderBy(F.desc("tokens")).first()["path"])
    joined = np.concatenate(list(file.tokens()))
    assert len(file) == -(-len(joined) // 64) and not file.ids(0).flags.owndata
    i = len(file) - 1
    assert (file.ids(i)[np.array(file.mask(i))] == joined[64 * i :]).all()


def test_ids_over_16_bits_are_kept(documents, scratch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.BPE({c: 70_000 + i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{scratch}/bytes.json")
    read = by_id(token_files.token_table(documents.where("doc_id = 8"), f"{scratch}/bytes.json"))
    assert read[8]["ids_crc32"] == zlib.crc32(np.array([*tokenizer.encode("a b").ids, 2], "<u4").tobytes())


def test_sentencepiece_round_trip(documents, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    original = SentencePieceProcessor(model_file=path)
    got = by_id(pieces.encode_and_decode(documents.where("doc_id IS NOT NULL"), path))
    for i, text in enumerate(TEXTS):
        ids = original.encode(text or "")
        assert (got[i]["n_tokens"], got[i]["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert got[i]["same_ids"] and got[i]["round_trip"]
    assert pieces.encode_and_decode(empty, path).count() == 0


def test_pieces_are_the_same_with_more_threads(documents):
    path = tokenizer_file("piece_bpe_32k.model")
    one, two = (pieces.encode_and_decode(documents, path, threads=n).collect() for n in (1, 2))
    assert sorted(one, key=str) == sorted(two, key=str)


class CountedTexts:
    """A tokenizer that remembers how many texts or words it was given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.given = tokenizer, 0

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode(self, text, **how):
        self.given += len(text)
        return self.tokenizer.encode(text, **how)

    def encode_batch_fast(self, texts, **how):
        self.given += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **how)


#: Made-up words, among them some with marks that vocabularies use for a space, and odd white space.
MANY_WORDS = [" ".join(f"w{i}x{i * i}" for i in range(3000)), "a  b \u2581c d\u2581e \u0120f g\n h\n\ni \u00a0 j ", " k\tl", "m\n", " "]


def test_new_words_are_given_to_the_piece_library_together(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path, rebuild = tokenizer_file("piece_bpe_32k.model"), pieces.rebuild
    monkeypatch.setattr(pieces, "rebuild", lambda path: (CountedTexts(rebuild(path)[0]), rebuild(path)[1]))
    codec = pieces.PieceCodec(path)
    ids, counts = codec.encode(MANY_WORDS[:1])
    assert codec.tokenizer.given < 30
    assert ids.tolist() == SentencePieceProcessor(model_file=path).encode(MANY_WORDS[0])
    ids, counts = codec.encode(MANY_WORDS)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == codec.original_ids(MANY_WORDS)


def test_new_words_are_given_to_the_byte_level_library_together(monkeypatch):
    import tokenizers

    path = tokenizer_file()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    counted = CountedTexts(tokenizer)
    monkeypatch.setattr(tokenizers.Tokenizer, "from_file", lambda path: counted, raising=False)
    encode = encoding.byte_level_encoder.__wrapped__(path)
    texts = [*MANY_WORDS, "word. word, word.\u00e9 x\u00b2. 5.; it's! _a_. \u4e00, <|endoftext|>. b<|endoftext|> c"]
    ids, counts = encode(texts[:1])
    assert counted.given < 30
    ids, counts = encode(texts)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_words_are_encoded_once_whatever_mark_or_line_break_follows():
    from tokenizers import Tokenizer

    path = tokenizer_file()
    encode = encoding.byte_level_encoder.__wrapped__(path)
    words = [f"w{i}\u00e9" for i in range(300)]
    # Made-up texts: each word before every mark and before a line break, then white space of all kinds.
    texts = [f" {w}{m} x\nx" for w in words for m in (".", ",", "***", ")", "\n\n")]
    texts += [f"a{s}{t}{u}" for s in " \n\t\u00a0\u2003\u3000" for t in " \n\u2028" for u in ("b", " <|endoftext|>", "\u201cb", " ", "")]
    ids, counts = encode(texts)
    assert encode.known < 2 * len(words)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_every_text_with_other_ids_than_the_original_is_told(spark, monkeypatch):
    path = tokenizer_file("piece_bpe_32k.model")
    encode = pieces.PieceCodec._encode

    def faulty(self, new):
        ids, counts = encode(self, new)
        return np.where(np.repeat([c == "odd" for c in new], counts), 5, ids), counts

    monkeypatch.setattr(pieces.PieceCodec, "_encode", faulty)
    codec = pieces.PieceCodec(path)
    monkeypatch.setattr(pieces, "piece_codec", lambda *_: codec)
    batch = lambda *texts: pieces.pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": list(texts)})
    seen = []
    table = spark.createDataFrame([], SCHEMA)
    monkeypatch.setattr(type(table), "mapInArrow", lambda self, rows, schema: seen.append(rows))
    pieces.encode_and_decode(table, path)
    got = [r.column("same_ids").to_pylist() for r in seen[0](iter([batch("an odd word", "a word"), batch("one more odd word")]))]
    assert got == [[False, True], [False]]


def test_personal_data(documents, empty):
    found = by_id(personal_data.find_personal_data(documents))
    assert [found[13][f"n_{k}"] for k in personal_data.KINDS] == [1, 1, 1, 1]
    assert all(found[i]["spans"] == "" for i in (0, 8, 10, 11, 14, 16))
    clean = by_id(personal_data.mask_personal_data(documents))
    assert clean[13]["text"].startswith("mail [EMAIL] or [PHONE] from [IP] with [CARD]")
    assert clean[0]["text"] == BASE and clean[11]["text"] is None
    assert personal_data.find_personal_data(empty).count() == 0


def test_the_model_labels_held_out_lines():
    # Made-up lines with card numbers, some with a wrong check digit.
    draw = np.random.default_rng(5)
    number = lambda n: "".join(map(str, draw.integers(0, 10, n)))
    lines = [f"{prose(i, 4)} {number(16) if i % 2 else number(5)} {prose(i + 1, 3)}." for i in range(300)]
    crf = personal_data.train_on_lines(lines[:200])
    hits = 0
    for i, line in enumerate(lines[200:]):
        raw = np.frombuffer(line.encode(), np.uint8)
        spans = personal_data.model_spans(personal_data.Texts(raw, np.array([0, len(raw)])), crf)[0]
        hits += [line[a:b] for a, _, b in spans] == [w for w in line.split() if w.isdigit() and len(w) == 16]
    assert hits >= 95


# Made-up data in forms that the patterns miss: no plus sign, a wrong check digit, spaces around the @.
MISSED = ["(017) 555-7713", "017-555-7713", "030 1234567", "4111 1111 1111 1112", "4111111111111112", "jo @ example.org", "2001:db8::1"]
PLAIN = ["2024-01-15 at 12:30", "Version 2.0.", "1,234,567", "10 20 30 40 50", "@jo"]


def test_data_that_the_patterns_miss_is_masked(spark):
    rows = [(i, f"it was {x} then", None, None, None, "") for i, x in enumerate(MISSED + PLAIN)]
    clean = by_id(personal_data.mask_personal_data(spark.createDataFrame(rows, SCHEMA)))
    kinds = ["PHONE"] * 3 + ["CARD"] * 2 + ["EMAIL", "IP"]
    assert [clean[i]["text"] for i in range(len(rows))] == [f"it was {x} then" for x in [*(f"[{k}]" for k in kinds), *PLAIN]]


def test_a_card_number_anywhere_in_a_long_list_is_found_whole():
    # A made-up card number with a wrong check digit.
    card, numbers = "4111 1111 1111 1112", [str(i % 90 + 1) for i in range(140)]
    for at in range(55, 70):
        text = " ".join([*numbers[:at], card, *numbers[at:]])
        raw = np.frombuffer(text.encode(), np.uint8)
        spans = personal_data.model_spans(personal_data.Texts(raw, np.array([0, len(raw)])), personal_data.default_model())[0]
        assert [text[a:b] for a, _, b in spans] == [card]


def test_license_phrases_and_notices(documents, empty):
    got = by_id(licenses.scan_licenses(documents))
    assert tuple(got[14])[1:] == (16, 4, 6, 13, "cc-by,gpl,reserved", "cc-by,gpl,mit,reserved", 1.0)
    assert tuple(got[11])[1:] == (0, 0, None, None, "", "", 0.0)
    assert licenses.scan_licenses(empty).count() == 0


def test_licenses_in_long_texts_equal_a_search_of_every_passage(spark):
    # Texts made up from words of the notices, whole and damaged notices and other words, several blocks long.
    draw = np.random.default_rng(11)
    known = sorted({w for t in licenses.NOTICES for w in t.text.split()})
    texts = ["MIT released a study of drivers under thirty who had lost the license to drive", ""]
    for i in range(60):
        parts = []
        while len(parts) < 420:
            kind = draw.integers(0, 12)
            t = [*licenses.NOTICES, *licenses.PHRASES][draw.integers(0, 11)].text.split()
            if kind == 0:
                del t[draw.integers(0, len(t))]
            if kind == 1:
                t.insert(int(draw.integers(0, len(t))), "x")
            parts += t if kind < 3 else draw.choice(known, 9).tolist() if kind < 4 else prose(int(draw.integers(0, 9**9)), 30).split()
        texts.append(" ".join(parts))
    got = by_id(licenses.scan_licenses(spark.createDataFrame([(i, t, None, None, None, "") for i, t in enumerate(texts)], SCHEMA)))
    for i, text in enumerate(texts):
        words = text.lower().split()
        starts, labels, score = [], set(), 0.0
        for t in licenses.PHRASES:
            phrase = t.text.split()
            at = [j for j in range(len(words)) if words[j : j + len(phrase)] == phrase]
            starts += at
            labels |= {t.label} if at else set()
        base = ",".join(sorted(labels))
        score = 1.0 if starts else 0.0
        for t in licenses.NOTICES:
            want, n = set(t.text.split()), -(-3 * len(t.text.split()) // 2)
            share = max((len(want & set(words[j : j + n])) / len(want) for j in range(len(words))), default=0)
            if share >= 0.9:
                labels.add(t.label)
                score = max(score, share)
        assert tuple(got[i])[1:] == (
            len(words), len(starts), min(starts, default=None), max(starts, default=None), base, ",".join(sorted(labels)), pytest.approx(score)
        )
    assert got[0]["labels"] == ""


def shingle_set(text: str | None) -> frozenset:
    words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates(documents, empty, spark, monkeypatch):
    # Small blocks, so that a group of near copies takes several cells.
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    draw = np.random.default_rng(3)
    more = [(100 + i, edited(BASE, *draw.integers(0, 200, draw.integers(1, 14)).tolist()), None, None, None, "") for i in range(80)]
    table = saved(documents.where("doc_id IS NOT NULL").unionByName(spark.createDataFrame(more, SCHEMA)), "test-near")
    sets = {r["doc_id"]: shingle_set(r["text"]) for r in table.collect()}
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if label[a] > label[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b]
        if all(label[label[d]] == label[d] for d in sets):
            break
    got = by_id(near_duplicates.near_duplicate_groups(table))
    assert {d: (len(s), label[d]) for d, s in sets.items()} == {d: (r["n_shingles"], r["component_id"]) for d, r in got.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_url_rules(spark):
    urls = ["http://A.example.net/en/x?q", "https://b.net/de/", "ftp://example.com/de/1#a", "http://x.org/fr/", "http://net", "example.net/en/", None, "http://enet/x"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [r["verdict"] for r in got] == ["allow", "block", "block", "allow", *["allow"] * 4]
    assert (got[0]["host"], got[0]["path"]) == ("a.example.net", "/en/x")


@pytest.mark.parametrize("most_rows", [4_000_000, 0])
def test_repeated_passages(documents, empty, monkeypatch, most_rows):
    # Both ways to find passages again: anchors sent to every task, and joined.
    monkeypatch.setattr(repeated_passages.recurring_passages, "__defaults__", (most_rows,))
    got = by_id(repeated_passages.without_repeats(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])))
    first: dict = {}
    for i, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        gone = {k for j in range(len(words) - 19) if first.setdefault(tuple(words[j : j + 20]), (i, j)) != (i, j) for k in range(j, j + 20)}
        assert tuple(got[i])[1:] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert repeated_passages.without_repeats(empty).count() == 0


def test_a_passage_that_first_stands_in_a_row_without_an_id(spark):
    # The later document shares only a part of the passage.
    rows = [(None, BASE, None, None, None, ""), (1, prose(7, 30) + " " + " ".join(BASE.split()[40:90]), None, None, None, "")]
    got = by_id(repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA)))
    assert (got[None]["text"], got[1]["text"]) == (BASE, prose(7, 30))


def test_pipeline(spark, documents, empty, scratch):
    os.makedirs(f"{scratch}/a")
    for table in (documents, empty):
        docs = table.drop("digest")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = saved(stage(spark, docs, scratch), "test-stage")
            assert after.dtypes == docs.dtypes and after.count() <= docs.count()
            docs = after
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
        assert packed.select("doc_id").distinct().count() == docs.count()


def test_texts_are_cut_only_at_spaces_after_other_characters():
    for size in range(6):
        for text in map("".join, itertools.product("a \n\u00a0", repeat=size)):
            cuts = [k for k in range(1, size - 1) if text[k] == " " and not text[k - 1].isspace()]
            assert encoding.chunks(text) == [text[i:j] for i, j in zip([0, *(k + 1 for k in cuts)], [*cuts, size], strict=True)]
