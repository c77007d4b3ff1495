"""Corpus operators against plain readings of their rules, on small rows with odd ones.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dealscope.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    personal_data,
    sharding,
)
from dealscope.llm.components import connect

SCHEMA = "doc_id long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(count, seed=1):
    """Random texts with a shared vocabulary, some of them copies with one word changed."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 5))) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(count)]
    for i in range(0, count, 5):
        texts[i] = texts[(i * 7 + 1) % count] + draw.choice(["", " End.", " x"])
    return texts


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", " ", "\t\n", "One", "É ÉÉ x", "0", "long " * 30_000, "Same text", "Same text"]
    # Null and repeated ids, and a repeated row.
    return ([(i, t) for i, t in enumerate(_texts(120) + odd)]
            + [(None, "Same text"), (None, None), (3, "Same text"), (4, "again"), (4, "again")])


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token_in_place(documents, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(documents, path, length=256).checkpoint()
    placed = packing.place_pieces(pieces.withColumn("key", F.crc32("ids")), length=256)
    found = placed.collect()
    whole = sorted(zlib.crc32(np.array(ids[i:i + 256], "<u4").tobytes()) for _, text in rows
                   for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [1]]
                   for i in range(0, len(ids), 256))
    assert sorted(r.key for r in found) == whole
    at = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 256
    assert len(at) <= 1.05 * sum(at.values()) / 256 + 1
    joined = packing.assemble(placed).collect()
    assert sum(len(r.ids) for r in joined) == 4 * sum(at.values())
    assert packing.place_pieces(packing.token_pieces(empty, path)).count() == 0


def test_words_are_encoded_as_in_their_text():
    import pyarrow as pa

    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["don't, A.B x!!y 12a", "é ΑΣ Σ　q", "a<|endoftext|>b", "İ ß ŉ ÀÉ,x", "a\x1cb \x00", ""]
    for part in (texts, texts[:2]):  # special tokens change how a batch is read
        ids, bounds = encoder.encode(pa.array(part), 1)
        for i, text in enumerate(part):
            want = encoder.whole.encode(text, add_special_tokens=False).ids + [1]
            assert ids[bounds[i]:bounds[i + 1]].tolist() == want


def test_best_fit_closes_the_fullest():
    packer = packing.OpenSequences(10, 2)
    assert [packer.place(n) for n in (6, 7, 3, 5, 4, 5)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (2, 5)]
    packer = packing.OpenSequences(10, 2)
    # The third opens a sequence, for which the one with 8 tokens closes.
    assert [packer.place(n) for n in (7, 8, 9, 3, 2)] == [(0, 0), (1, 0), (2, 0), (0, 7), (3, 0)]


def test_shards_are_contiguous_and_balanced(documents, rows, empty):
    found = sharding.assign_shards(documents.filter("length(text) < 1000 or text is null"), 4).collect()
    assert sorted(r["size"] for r in found) == sorted(
        len((t or "").encode()) + 1 for _, t in rows if len(t or "") < 1000)
    order = sorted(found, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in order]
    assert ids == sorted(ids)
    sizes = []
    for shard in range(4):
        own = [r for r in order if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        sizes.append(sum(r["size"] for r in own))
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    assert sharding.assign_shards(empty).count() == 0


def test_exact_copies_leave_one_row_per_text(documents, rows, empty):
    found = exact_dedup.resolve_copies(documents).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).digest(), []).append(doc_id)
    assert len(found) == len(rows)
    for r in found:
        ids = groups[bytes(r.digest)]
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.group_size == len(ids)
    kept = [bytes(r.digest) for r in found if r.kept]
    assert sorted(kept) == sorted(groups)
    assert exact_dedup.resolve_copies(empty).count() == 0


def test_exact_copies_of_an_earlier_corpus_go(spark):
    earlier = spark.createDataFrame([(100, "a"), (101, "a"), (102, "b")], SCHEMA)
    history = exact_dedup.digest_groups(exact_dedup.text_digests(earlier))
    new = spark.createDataFrame([(1, "a"), (2, "c"), (3, "c"), (4, "d")], SCHEMA)
    found = exact_dedup.resolve_copies(new, history).orderBy("doc_id").collect()
    assert [(r.doc_id, r.keep_id, r.kept) for r in found] == [
        (1, 101, False), (2, 3, False), (3, 3, True), (4, 4, True)]


def test_digest_hash_is_minimal_and_perfect():
    digests = np.random.default_rng(0).integers(0, 256, (5000, 32), np.uint8)
    assert sorted(exact_dedup.DigestHash(digests).slots(digests)) == list(range(5000))


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(documents, rows, empty):
    prints = {_fingerprint(t) for _, t in rows}
    found = near_dedup.near_duplicates(documents, max_bits=12).collect()
    assert {r.fingerprint % (1 << 64) for r in found} == prints
    root = {p: p for p in prints}
    for _ in prints:  # spread the smallest print over the links
        for a in prints:
            root[a] = min(root[b] for b in prints if (a ^ b).bit_count() <= 12)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(root[_fingerprint(text)], []).append(doc_id)
    smallest = {k: min((i for i in v if i is not None), default=None) for k, v in groups.items()}
    assert len(groups) < len(prints)
    for r in found:
        assert r.component_id == smallest[root[r.fingerprint % (1 << 64)]]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_blocks_are_split_without_losing_links(spark):
    draw = random.Random(3)
    prints = {0}
    while len(prints) < 400:  # a chain of steps of up to three bits around one print
        prints.add(draw.choice(sorted(prints)) ^ sum(1 << b for b in draw.sample(range(20, 50), 3)))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    parts = near_dedup.blocks(table, 3, block_rows=50)
    assert parts.select("mask").distinct().count() > 4
    together = {}
    for r in parts.collect():
        together.setdefault((r.mask, r.shared), set()).add(r.fingerprint)
    for a in list(prints)[:60]:
        near = {b for b in prints if (a ^ b).bit_count() <= 3}
        assert near <= set().union(*[g for g in together.values() if a in g])


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201)]
    table = spark.createDataFrame(links, "node long, other long")
    found = {r.node: r.root for r in connect(table).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 130)}, 201: 200}


def test_benchmark_passages_are_found_word_by_word(spark, documents, rows, empty):
    texts = [t for _, t in rows if t and len(t) < 1000]
    items = [(0, texts[3]), (1, " ".join(texts[9].split()[5:25]).upper()), (2, "One"), (3, None), (4, "!"),
             (5, "never found here at all"), (6, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    want = []
    for _, text in rows:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        want.append((len(words), len(hit), sorted(found)))
    # Clashing columns are replaced; several passes over the benchmark give the same.
    clashing = documents.withColumn("items", F.lit(1))
    for size in (1 << 20, 10):
        got = decontamination.find_contamination(clashing, benchmark, pass_words=size).collect()
        assert sorted((r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)
    assert decontamination.find_contamination(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_contamination(empty, benchmark).count() == 0


PERSONAL = [
    "write to a.b@mail.example.com, or x@y", "@@ a@b.c.d_e@f.g", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "4111111111111111 5", "7" * 5000,
    "call +1 (017) 555-7713 now, +12, +123456789012345678", "é€𝄞 a@b.cd", None, "", "a" * 50_000 + "@",
    "IBAN GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32", "SSN 123-45-6789", "code 123-45-6789",
]


def test_personal_data_matches_the_plain_patterns(spark):
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: max(map(int, m.split("."))) < 256),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    table = spark.createDataFrame(list(enumerate(PERSONAL)), SCHEMA)
    found = {r.doc_id: r.findings for r in personal_data.find_personal_data(table).collect()}
    for number, text in enumerate(PERSONAL):
        for kind, (pattern, confirm) in plain.items():
            text = "" if text is None else text
            want = [m.span() for m in re.finditer(pattern, text) if confirm(m[0])] if len(text) < 9999 else []
            assert [(f.start, f.end) for f in found[number] if f.kind == kind] == want, (text[:50], kind)
    assert [(f.kind, f.start, f.end) for f in found[11] if f.kind == "iban"] == [("iban", 5, 32)]
    # Context words decide about numbers that no checksum confirms.
    assert [f.kind for f in found[12]] == ["national_id"] and found[13] == []


def test_account_numbers_end_where_other_words_follow(spark):
    # Published sample numbers in made-up texts; ZZ is no country.
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    unknown = "ZZ33 1234 5678 9012 345"
    cases = {f"{british} BIC NWBKGB2L": [british], f"{british} {german} 100 EUR": [british, german],
             f"REF AB12 {british} 7": [british], f"{german.replace(' ', '')} BIC X": [german.replace(" ", "")],
             f"{unknown} BIC": [unknown], f"{british}1 BIC": [], "GB82 WEST 1234 5698 7654 33 BIC": []}
    table = spark.createDataFrame(list(enumerate(cases)), SCHEMA)
    found = {r.doc_id: r.findings for r in personal_data.find_personal_data(table).collect()}
    for number, (text, want) in enumerate(cases.items()):
        assert [text[f.start:f.end] for f in found[number] if f.kind == "iban"] == want, text
