"""Each operator against a plain version of its result, on small rows built here.

The texts are made up for these tests, credentials included.
"""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from ambulo.llm import exact, licenses, packing, pieces, quality, secret_scan, sharding, simhash, toxicity, urls
from ambulo.llm.components import connected_components
from ambulo.llm.rows import keep_rows, tokenizer_file
from ambulo.llm.trees import fit_trees
from ambulo.session import fresh_dir

WORDS = "the of and heat onan thing erly Straße été niño don't 42 x-y".split()


def made_texts(count=60, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) + rng.choice(["", ",", ".", "\n"]) for _ in range(rng.randint(1, 90))) for _ in range(count)]
    odd = [None, "", " ", "\n\t ", "a\x1cb \x85c\xa0d", "中文字 \U0001f600 é ▁x", "z" * 5000, "word " * 9000]
    return texts + texts[:7] + odd


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd texts, repeated rows, a null id, and other columns whose names clash with results."""
    rows = [(i, text, "x", 1.5, -1) for i, text in enumerate(made_texts())]
    rows += [rows[0], rows[0], (None, "the of and", "x", 0.0, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, Score string, fingerprint double, component_id long")


@pytest.fixture(scope="module")
def texts(docs):
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def answers(frame, *columns):
    return sorted((tuple(row[c] for c in columns) for row in frame.collect()), key=str)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    model, tokenizer = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("word_bpe_49k.json").decode()
    index = exact.DigestIndex(spark, fresh_dir(spark, "index"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for frame in (
        pieces.decode_pieces(pieces.encode_pieces(none, model), model),
        packing.pack_documents(none, tokenizer),
        exact.deduplicate(none, index, "first"),
        urls.judge_urls(pages, [("block", "net/")]),
        licenses.scan_licenses(none),
        simhash.near_duplicates(none),
        sharding.place_rows(none, ["doc_id"], ["a", "b"], 11),
        toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)),
        secret_scan.scan_secrets(none),
        quality.judge_quality(none, quality.train_quality(none, labels)),
    ):
        assert frame.count() == 0


def test_pieces_match_the_library(docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    expected = [(i, ids := library.encode(text), library.decode(ids) if ids else "") for i, text in texts]
    assert answers(found, "doc_id", "ids", "text") == sorted(expected, key=str)


def test_pieces_of_random_strings():
    model = tokenizer_file("piece_bpe_32k.model")
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    rng = random.Random(1)
    made = ["".join(rng.choices(" ▁  aeinth.,\n\t€é中\x00lo19'\"-", k=rng.randint(0, 40))) for _ in range(5000)]
    made += [" " * n + "the" + " " * (n % 7) for n in range(70)]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(made)] == library.encode(made)


def test_packing_places_every_token_once(docs, texts):
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    library = tokenizers.Tokenizer.from_str(tokenizer)
    rows = packing.pack_documents(docs, tokenizer, capacity=512).collect()
    expected = []
    for i, text in texts:
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            part = ids[at : at + 512]
            expected.append((i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512
    assert len(sequences) <= 1.05 * sum(row.length for row in rows) / 512 + 1


@pytest.mark.parametrize("capacity", [7, 64, 500])
def test_plans_hold_all_pieces(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(1, 400)))
        plan = packing.plan_sequences(counts, capacity)
        lengths = np.sort(list(counts.elements()))
        number = np.arange(len(lengths))
        first, each, length, sequence, offset = plan[np.searchsorted(plan[:, 0], number, "right") - 1].T
        behind, inside = np.divmod(number - first, each)
        assert (length == lengths).all()
        used = np.zeros((sequence + behind).max() + 1, int)
        np.add.at(used, sequence + behind, lengths)
        assert used.min() > 0 and used.max() <= capacity
        assert len(set(zip(sequence + behind, offset + inside * length))) == len(lengths)


def plain_dedup(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i is None, i or 0, i))
    return {text: (min(group)[3], len(group)) for text, group in groups.items()}


def test_exact_dedup(spark, docs, texts):
    index = exact.DigestIndex(spark, fresh_dir(spark, "index"), buckets=4)
    for _ in range(2):  # repeating a batch changes nothing
        found = exact.deduplicate(docs, index, "first")
        expected, rows = plain_dedup(texts), found.collect()
        keys = {hashlib.sha256(text.encode()).digest(): best for text, best in expected.items()}
        assert len(rows) == len(texts)
        assert all((row.keep_id, row.group_size) == keys[bytes(row.digest)] for row in rows)
        assert Counter(bytes(row.digest) for row in rows if row.kept) == dict.fromkeys(keys, 1)
        assert index.entries().count() == len(keys)
    more = spark.createDataFrame([(900, texts[3][1] + " "), (901, "quite new")], "doc_id long, text string")
    later = {row.doc_id: (row.keep_id, row.kept) for row in exact.deduplicate(more, index, "second").collect()}
    assert later == {900: (expected[re.sub(r"\s", "", texts[3][1])][0], False), 901: (901, True)}
    kept = keep_rows(docs, found.where("kept"))
    assert kept.columns == docs.columns and kept.count() == len(expected)


def plain_components(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_connected_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randint(0, 99), rng.randint(0, 99)) for _ in range(60)] + [(7, 7), (5, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert found == plain_components({n for link in real for n in link}, real)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rng = random.Random(8)
    base = [[rng.choice(WORDS) + str(rng.randint(0, 300)) for _ in range(rng.randint(40, 300))] for _ in range(25)]
    texts = [" ".join(words) for words in base]
    for words in base * 6:
        copy = words[:]
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    rows = list(enumerate([*texts, None, "", " \n", "One", "one two", texts[0]]))
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    prints = {i: plain_fingerprint(text or "") for i, text in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = plain_components(prints, links)
    assert len(links) > 30
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found.collect()} == {i: (prints[i], groups[i]) for i in prints}


def test_large_groups_of_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng, made = random.Random(2), set()
    for start in (rng.getrandbits(64) for _ in range(6)):
        for _ in range(120):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                start ^= 1 << bit
            made.add(start - 2**64 if start >= 2**63 else start)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in made], "fingerprint long"), 3)
    found = [(r.a, r.b) for r in links.collect()]
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    assert all(near(a, b) for a, b in found)
    assert plain_components(made, found) == plain_components(made, [(a, b) for a in made for b in made if a < b and near(a, b)])


def test_url_rules_and_aliases(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    canonical = '<LINK href="{}" rel=canonical>'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [
        (0, "http://A.Example.NET/en/1?q", None, "a.example.net", "/en/1", "example.net/en/", "allow"),
        (1, "http://bad.net/x", "", "bad.net", "/x", "net/", "block"),
        (2, "https://shop.com/a#top", canonical("http://bad.net/x"), "shop.com", "/a", None, "block"),
        (3, "http://shop.com/b", refresh("/a"), "shop.com", "/b", None, "block"),
        (4, "http://mixed.com/", canonical("http://bad.net/y"), "mixed.com", "/", None, "allow"),
        (5, "http://x.org/fr/2", canonical("//mixed.com/"), "x.org", "/fr/2", "org/fr/", "allow"),
        (6, "http://internet/x", None, "internet", "/x", None, "allow"),
        (7, "http://bad.net", None, "bad.net", "", None, "allow"),
        (8, None, canonical("http://bad.net/x"), "", "", None, "allow"),
        (9, "no scheme", None, "", "", None, "allow"),
        (9, "no scheme", None, "", "", None, "allow"),
    ]
    frame = spark.createDataFrame([(*p[:3], "clash") for p in pages], "page_id long, url string, html string, verdict string")
    found = urls.judge_urls(frame, rules)
    assert answers(found, "page_id", "host", "path", "rule", "verdict") == sorted([(p[0], *p[3:]) for p in pages], key=str)


def test_links_with_character_references(spark):
    link = '<link rel="canonical" href="{}">'.format
    named = ["http://bad.net/x?a=1&amp;b=2", "http://bad.net/x?a=1&#038;b=2", "http:&#x2F;&#x2F;bad.net/x?a&#x3D;1&#X26;b=2"]
    pages = [(i, f"http://shop.com/{i}", link(target)) for i, target in enumerate([*named, "http://bad.net/x?a=1&amp;amp;b=2"])]
    found = urls.page_links(spark.createDataFrame(pages, "page_id long, url string, html string"))
    targets = ["http://bad.net/x?a=1&b=2"] * 3 + ["http://bad.net/x?a=1&amp;b=2"]
    assert answers(found, "source", "target") == [(f"http://shop.com/{i}", target) for i, target in enumerate(targets)]
    pages = [(0, "http://shop.com/?a=1&b=2", None), (1, "http://bad.net/", link("http://shop.com/?a=1&amp;b=2"))]
    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "net/")])
    assert answers(judged, "page_id", "verdict") == [(0, "block"), (1, "block")]


def test_url_filter_runs_without_python(spark):
    frame = spark.createDataFrame([(1, "http://a.net/", "<p>")], "page_id long, url string, html string")
    plan = urls.judge_urls(frame, [("block", "net/")])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


def test_licenses(spark):
    apache, permission = licenses.TEMPLATES["Apache-2.0"], licenses.TEMPLATES["MIT-text"]
    changed = permission.replace("free of charge", "at no charge")
    rows = [(0, f"heat erly. {apache} onan"), (1, f"x {changed}\n{apache}"), (2, "the software is free of errors"), (3, None), (4, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.template) for r in found) == [(0, "Apache-2.0"), (1, "Apache-2.0"), (1, "MIT-text")]
    text = dict(rows)
    for r in found:
        assert text[r.doc_id][r.start : r.end].split()[0] in ("Licensed", "Permission")
        assert r.coverage == 1 or r.template == "MIT-text" and 0.8 < r.coverage < 1


def test_real_license_notices():
    scan = licenses.LicenseScanner(licenses.TEMPLATES, 0.8).scan
    gnu = """# This {0} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {1} as published by
# the Free Software Foundation; either version {2} of the License, or
# (at your option) any later version."""
    notices = {
        gnu.format("program", "General Public License", "3"): "GPL-3.0-grant",
        gnu.format("program", "General Public License", "2"): "GPL-2.0-grant",
        gnu.format("library", "Lesser General Public License", "2.1"): "LGPL-2.1-grant",
        gnu.format("program", "Affero General Public License", "3"): "AGPL-3.0-grant",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0-header",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0-header",
    }
    for notice, name in notices.items():
        ((found, start, end, _, coverage),) = scan(f"x 1\n{notice}\n\nimport os")
        assert found == name and coverage > 0.9 and end > len(notice)
    for name in licenses.TEMPLATES:  # whole texts are found whole, and as nothing else
        text = licenses.TEMPLATES[name]
        ((found, start, end, _, coverage),) = scan(f"/* {text} */")
        assert (found, start, end, coverage) == (name, 3, 3 + len(re.sub(r"\W+$", "", text)), 1)


@pytest.mark.parametrize("words", [1, 15, 40])
def test_long_names_of_holders(words):
    # made-up holders
    scan, holder = licenses.LicenseScanner(licenses.TEMPLATES, 0.8).scan, " ".join(f"Holder{i}" for i in range(words))
    for name in ("BSD-2-Clause-text", "BSD-3-Clause-text", "MIT-text", "ISC-text", "Zlib-text", "CC0-1.0-header"):
        text = licenses.OWN_PART.sub(holder, licenses.TEMPLATES[name])
        ((found, start, end, _, coverage),) = scan(f"x = 1\n{text}\nimport os")
        assert (found, start, end, coverage) == (name, 6, 6 + len(re.sub(r"\W+$", "", text)), 1)


def test_related_licenses_are_told_apart():
    scan = licenses.LicenseScanner(licenses.TEMPLATES, 0.8).scan
    notices = {
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "licensed under the GNU General Public License v3": ["GPL-3.0-brief"],
        "licensed under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
        "licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Released under the Example License": [],
    }
    assert {notice: [match[0] for match in scan(notice)] for notice in notices} == notices


def test_sharding(spark, docs):
    shards = [f"s{i}" for i in range(10)]
    table, fewer = sharding.slot_table(shards, 1009), sharding.slot_table(shards[:-1], 1009)
    assert Counter(table.tolist()).keys() == set(range(10)) and max(np.bincount(table)) - min(np.bincount(table)) <= 1
    assert np.mean((table != fewer) & (table != 9)) < 0.15
    placed = sharding.place_rows(docs, ["doc_id"], shards, 1009).collect()
    assert len(placed) == docs.count() and all(r.shard == shards[table[r.slot]] for r in placed)
    with pytest.raises(ValueError):
        sharding.slot_table(shards, 1000)


def test_toxicity_grammar():
    score = toxicity.ToxicityModel().score
    assert min(map(score, ["You are an idiot.", "what a moron", "I will hurt you, all of you will burn"])) > 0.3
    assert max(map(score, ["", "you are kind", "You are not an idiot.", "They said he called them scum.", "the trashy novel"])) < 0.3


def test_toxicity_learns_unknown_insults(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):  # "zorb" with any ending is an insult in this made-up language
        words = [rng.choice("aeiou") + rng.choice(["rin", "mel", "tak", "sol"]) + str(rng.choice("bcdfg")) for _ in range(40)]
        toxic = i % 5 == 0
        words[3:3] = ["zorb" + rng.choice(["a", "en", "ik", "ul"])] * toxic
        rows.append((i, " ".join(words + [f"uniq{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}zz"]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 600"))
    found = {r.doc_id: r.score >= 0.3 for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i] == bool(toxic) for i, _, toxic in rows if i >= 600)


def test_secrets_as_they_stand_and_behind_encodings():
    key, digest = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2
    wrap = lambda text: base64.b64encode(text.encode()).decode()
    packed = base64.b64encode(zlib.compress(f"password={digest}!".encode())).decode()
    spans = lambda text: [(kind, text[a:b], plain) for kind, a, b, plain in secret_scan.find_secrets(text)]
    assert spans(f"x {key}, {digest} AKIA12") == [("access", key, True), ("hex", digest, True)]
    assert spans('API_KEY": "abcdef" token=ab secret') == [("assign", 'API_KEY": "abcdef', True)]
    assert ("assign", "%70assword%3Dhunter22", False) in spans("a %70assword%3Dhunter22 b")
    assert ("access", wrap(wrap(f"my {key}.")), False) in spans(f"see {wrap(wrap(f'my {key}.'))} there")
    assert ("hex", packed, False) in spans(f"blob {packed}.")
    assert ("assign", r"token\u003dabcdefg", False) in spans(r"token\u003dabcdefg")
    assert spans("%%% 100%25 \\ %zz") == [] == spans("")
    assert secret_scan.masked(f"a {key} b") == "a [SECRET] b" and secret_scan.masked(None) is None


def test_secrets_in_large_compressed_blocks_and_accented_text():
    secret = "password=" + "hunter22"
    for before in range(secret_scan.UNPACKED_AT_ONCE - len(secret), secret_scan.UNPACKED_AT_ONCE + 1, 3):
        packed = base64.b64encode(zlib.compress(b" " * before + secret.encode() + b" " * 9000)).decode()
        assert secret_scan.find_secrets(f"see {packed}") == [("assign", 4, 4 + len(packed), False)]
    accented = base64.b64encode(f"clé été: {secret}".encode()).decode()
    assert secret_scan.find_secrets(accented) == [("assign", 0, len(accented), False)]


def test_repeated_encoded_secrets():
    for data in (b"password=hunter22", zlib.compress(b"password=hunter22")):
        code = base64.b64encode(data).decode()
        found = secret_scan.find_secrets(f"{code} and {code}")
        assert found == [("assign", at, at + len(code), False) for at in (0, len(code) + 5)]
        assert secret_scan.masked(f"{code} and {code}.") == "[SECRET] and [SECRET]."


@pytest.mark.parametrize("pack", [bytes, zlib.compress, gzip.compress])
def test_encoded_secrets_behind_prefixes_and_over_line_ends(pack):
    code = base64.b64encode(pack(b"password=hunter22")).decode()
    for before in ("https://x.io/callback/", "data_", "a-", "id/", "x/y/z/"):
        text = f"see {before}{code} there"
        assert secret_scan.masked(text) == f"see {before}[SECRET] there"
    noise = " ".join(hashlib.sha256(bytes([i])).hexdigest()[:20] for i in range(40))
    for before in range(0, 120, 7):
        code = base64.encodebytes(pack(f"{noise[:before]} password=hunter22 {noise}".encode())).decode().strip()
        for lines in (code, code.replace("\n", "\r\n"), code.replace("\n", "\n  ")):
            text = f"blob:\n{lines}\nThe next line"
            assert secret_scan.find_secrets(text) == [("assign", 6, 6 + len(lines), False)]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "utf-16-le", "utf-16-be"])
def test_encoded_secrets_in_text_with_special_characters(encoding):
    for text in ("clé\u00a0: {}", "日本\u3000{}\u3000日本", "a\u200b{}", "\0{}\0", "{}", "\x1b[1m{}\x1b[0m"):
        for secret, kind in (("password=hunter22", "assign"), ("AKIA" + "ABCD1234" * 2, "access")):
            code = base64.b64encode(text.format(secret).encode(encoding)).decode()
            assert secret_scan.find_secrets(f"see {code}.") == [(kind, 4, 4 + len(code), False)]


@pytest.mark.parametrize("encode", [base64.b64encode, base64.encodebytes])
def test_long_encoded_runs_across_unpacked_blocks(encode, monkeypatch):
    monkeypatch.setattr(secret_scan, "UNPACKED_AT_ONCE", 1 << 14)
    noise = random.Random(5).randbytes(9000).hex(" ").encode()
    inner = encode(zlib.compress(noise + b" password=hunter22 " + noise))
    assert len(inner) > 1 << 14
    for before in (3000, 9000, 16000):
        packed = base64.b64encode(zlib.compress(b"some words " * (before // 11) + inner + b" more words" * 3000)).decode()
        assert secret_scan.find_secrets(f"see {packed}") == [("assign", 4, 4 + len(packed), False)]


def test_secret_scan_of_a_table(docs, texts):
    assert answers(secret_scan.scan_secrets(docs), "doc_id") == sorted([(i,) for i, _ in texts], key=str)


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics(docs, texts):
    model = fit_trees(np.ones((4, 8)), np.ones(4))
    found = quality.judge_quality(docs, model)
    assert answers(found, "doc_id", *quality.STATISTICS[:5]) == sorted([(i, *plain_statistics(t)) for i, t in texts], key=str)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in found.collect())


def test_trees_are_accurate_and_monotonic():
    rng = np.random.default_rng(5)
    rows = rng.random((4000, 3))
    labels = (rows[:, 0] + 0.5 * (rows[:, 1] > 0.6) + 0.2 * rng.standard_normal(4000) > 0.8).astype(float)
    model = fit_trees(rows[:3000], labels[:3000], {0: 1, 2: -1})
    assert np.mean((model.probability(rows[3000:]) > 0.5) == labels[3000:]) > 0.85
    for column, sign in ((0, 1), (2, -1)):
        grid = np.repeat(rng.random((50, 3)), 40, axis=0)
        grid[:, column] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(model.probability(grid).reshape(50, 40), axis=1) >= -1e-12).all()


@pytest.mark.parametrize(("label", "score"), [("toxic", "score"), ("quality", "quality")])
def test_held_out_accuracy(spark, data_dir, label, score):
    medium = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    if label == "toxic":
        scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.where(~held_out)))
    else:
        scored = quality.judge_quality(docs, quality.train_quality(docs, labels.where(~held_out)))
    answers_known = labels.where(held_out).select("doc_id", F.col(label).alias("label"))
    rows = scored.join(answers_known, "doc_id").select(score, "label").collect()
    high, low = [r[0] for r in rows if r[1]], [r[0] for r in rows if not r[1]]
    assert np.mean([(a > b) + 0.5 * (a == b) for a in high for b in low]) > 0.85


def test_digest_index_keeps_its_buckets(spark, docs):
    path = fresh_dir(spark, "index")
    first = exact.deduplicate(docs, exact.DigestIndex(spark, path, buckets=3), "first")
    assert first.where("kept").count() == first.select("digest").distinct().count()
    again = exact.DigestIndex(spark, path, buckets=7)
    assert again.buckets == 3 and exact.deduplicate(docs, again, "second").where("kept").count() == 0


def test_copies_of_one_text_are_dealt_to_many_tasks(spark):
    """Most rows share one text; with skewed joins split early, no task gets them all."""
    texts = spark.range(40_000).selectExpr("xxhash64(id) doc_id", "if(id % 4 > 0, 'same', concat('text ', id)) text")
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = exact.deduplicate(texts.repartition(16), exact.DigestIndex(spark, fresh_dir(spark, "index")), "all")
        dealt = Counter(row["task"] for row in found.withColumn("task", F.spark_partition_id()).collect() if row["group_size"] == 30_000)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert dealt.total() == 30_000 and max(dealt.values()) < 10_000
