"""Each text operator against a plain version of it, on small rows with odd ones among them.

All texts, secrets and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelscope.llm import (
    decontaminate,
    license_scan,
    line_dedup,
    packing,
    quality_rules,
    secret_scan,
    similar_sets,
    substring_dedup,
    token_store,
    web_archive,
)
from parcelscope.llm.common import new_folder, word_hashes
from parcelscope.llm.encoding import TextEncoder
from parcelscope.llm.shared_grams import exact_copies, in_chunks, spread_of_grams

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BYTE_BPE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def made_up(n: int, seed: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{int(draw.random() ** 2 * vocabulary)}" for _ in range(n))


def corpus() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages and lines, and odd texts."""
    long, passage = made_up(400, 1), made_up(30, 2)
    words = long.split()
    texts = [
        long,
        long,
        " ".join(words[:200] + ["changed"] + words[201:]),
        " ".join(words[:120]),
        f"{made_up(60, 3)} {passage} {made_up(50, 4)}",
        f"{passage}\n{made_up(80, 5)}",
        f"{made_up(70, 6)}\n{passage}",
        None,
        "",
        " \t\n ",
        "one",
        "one",
        "Two Words",
        "two words",
        "a\nb\nc",
        "the same line of twelve words that stands here more than once\n" * 3 + made_up(20, 7),
        f"short\nlines\n{made_up(12, 8)}\nend",
        f"x\nshort\nlines\n{made_up(12, 8)}\nend",
        "é ñ ü " * 30,
        "tab\tand\vvertical\fform\rreturn " * 5,
        made_up(5000, 9),
    ]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_substring_dedup_removes_windows_of_earlier_documents(docs, nothing):
    first: dict[tuple, int] = {}
    words = {i: (t or "").encode().split() for i, t in corpus()}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    for common_from in (64, 1):
        kept = substring_dedup.remove_repeated_passages(docs, common_from=common_from).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in kept} == expected
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_windows_around_a_common_passage_are_spread_over_groups():
    passage = made_up(20, 70, 5000)
    texts = [f"{made_up(15, 2 * i + 1000, 5000)} {passage} {made_up(15, 2 * i + 1001, 5000)}" for i in range(300)]
    chunk = pa.table({"chunk": [0] * 300, "doc_id": list(range(300)), "text": texts})
    seeds = [np.unique(substring_dedup.seeds_of_windows(substring_dedup.word_hashes(t), 13)[1]) for t in texts]
    _, held = substring_dedup.distinct_grams(seeds)
    # The passage is in very many other chunks, all else is in this one only.
    spread = np.where(held > 100, 255, 1).astype(np.uint8).tobytes()
    told = pa.table({"bucket": [0], "spread": [spread], "copies": pa.nulls(1, pa.list_(pa.int64()))})
    sent = substring_dedup._suffixes_of(chunk, told, 13, 50, 64)
    rows = np.bincount(sent.column("group").to_numpy(), minlength=50)
    assert rows.sum() > 1000 and rows.max() < 3 * rows.mean()


def test_similar_documents_match_pairwise_comparison(docs, nothing):
    sets = {}
    for i, t in corpus():
        w = [x.lower() for x in WORD.findall(t or "")]
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    expected = {i: (len(s), group[i]) for i, s in sets.items()}
    for block_docs in (4000, 2):
        found = similar_sets.similar_documents(docs, block_docs=block_docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
        assert len(found) == len(expected)
    assert similar_sets.similar_documents(nothing).count() == 0


def test_similar_documents_in_large_blocks_match_pairwise_comparison(spark):
    draw = random.Random(11)
    texts = []
    # One large group of differing near copies, and others that share its rare runs.
    for seed, copies in ((300, 60), (301, 12), (302, 3)):
        words = made_up(120, seed, 5000).split()
        for _ in range(copies):
            k = draw.randrange(120)
            texts.append(words[:k] + [f"own{len(texts)}"] + words[k + 1 :])
    texts += [texts[0][:70] + texts[61][60:110], texts[1][:70] + texts[61][60:110], texts[2][:95], texts[73][:50] + texts[3][:60]]
    draw.shuffle(texts)
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = similar_sets.similar_documents(docs, block_docs=10).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_large_blocks_send_each_set_a_few_times(spark):
    rows = [(i, i if i < 90 else 0, 0, 9_090) for i in range(9_090)]
    blocks = spark.createDataFrame(rows, "doc_id long, known long, block long, size long")
    sent = similar_sets._part_by_part(blocks, 100).groupBy("known").agg({"doc_id": "count"}).collect()
    # The 9,001 documents of the large group go to the one part of all others.
    assert {r[0]: r[1] for r in sent} == {0: 9_001} | {i: 92 for i in range(1, 90)}


def test_prefix_tree_links_all_similar_sets():
    draw = np.random.default_rng(5)
    base = [np.unique(draw.integers(0, 60, 30)) for _ in range(6)]
    sets = [np.unique(np.where(draw.random(len(b)) < 0.12, draw.integers(0, 60, len(b)), b)) for b in base for _ in range(12)]
    sets = [s.astype(np.uint64) for s in sets]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                group = [group[b] if g == group[a] else g for g in group]
    joined = list(range(len(sets)))
    for a, b in similar_sets.link_sets(list(range(len(sets))), sets, 75):
        joined = [joined[b] if g == joined[a] else g for g in joined]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)]
    assert [group[a] == group[b] for a, b in pairs] == [joined[a] == joined[b] for a, b in pairs]


def test_decontamination_finds_changed_passages_and_leaves_others(spark, nothing):
    items = [(0, made_up(30, 50, 5000)), (1, made_up(16, 51, 5000)), (2, None), (3, "too few words")]
    item = items[0][1].split()
    changed = [w if k not in (6, 13, 22) else "other" for k, w in enumerate(item)]
    texts = [
        f"{made_up(40, 60)} {items[0][1]} {made_up(40, 61)}",
        f"{made_up(40, 62)} {' '.join(changed)} {made_up(9, 63)}",
        items[1][1],
        made_up(3000, 64),
        " ".join(item[:9]) + " " + made_up(50, 65),
        "too few words",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.n_words, r.n_equal) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {(0, 0): (40, 30, 30), (1, 0): (40, 30, 27), (2, 1): (0, 16, 16)}
    assert decontaminate.find_passages(nothing, benchmark).count() == 0
    assert decontaminate.find_passages(docs, benchmark.where("false")).count() == 0


def test_decontamination_ignores_case_and_punctuation_around_words(spark):
    item = made_up(20, 52, 5000)
    words = item.split()
    texts = [f"{made_up(5, 65)} {item.upper()}", " ".join(f"“{w}”," if k % 3 else f"({w})" for k, w in enumerate(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = {(r.doc_id, r.start, r.n_words, r.n_equal) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {(0, 5, 20, 20), (1, 0, 20, 20)}


def test_decontamination_finds_a_passage_after_a_shorter_part_of_its_item(spark):
    items = [(i, made_up(35, 200 + i, 5000)) for i in range(40)]
    texts = []
    for _, item in items:
        words = item.split()
        texts.append(" ".join(words[:8] + ["other"] * 7 + words[15:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.n_equal) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {(i, i, 15, 20) for i in range(40)}


def test_decontamination_loses_nothing_to_a_full_filter(spark, monkeypatch):
    # A small filter that nearly every seed passes, as with a very large benchmark.
    monkeypatch.setattr(decontaminate, "filter_bits", lambda n_seeds: 15)
    items = [(i, made_up(18, 300 + i, 5000)) for i in range(400)]
    texts = []
    for i, item in items:
        words = [w if k not in (4, 9, 13) else "other" for k, w in enumerate(item.split())]
        texts.append(f"{made_up(20 + i % 8, 800 + i, 5000)} {' '.join(words)} {made_up(20, 1300 + i, 5000)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(400)}


def test_filter_grows_with_the_benchmark():
    assert [decontaminate.filter_bits(n) for n in (0, 32_000, 1_000_000, 80_000_000)] == [24, 24, 27, 30]


def test_masks_find_any_two_changes_in_fifteen_words():
    for a in range(15):
        for b in range(a):
            assert any(
                all(m[p - s] == "0" for p in (a, b) if s <= p < s + len(m))
                for m in decontaminate.MASKS
                for s in range(16 - len(m))
            )


def test_licenses_match_across_case_spelling_and_holder(spark, nothing):
    mit = (license_scan.Path(license_scan.__file__).parent / "licenses" / "MIT.txt").read_text()
    texts = [
        mit.replace("<year> <copyright holders>", "2020 Some Holder").replace("sublicense", "sub-license").upper(),
        f"{made_up(9, 1)}\nreleased under the mit licence\n",
        "Released under the MIT License",
        mit + "\nwith one more condition",
        None,
        "",
        "...",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license, r.line) for r in license_scan.find_licenses(docs).collect()}
    assert found == {(0, "MIT", None), (1, "MIT", 1), (2, "MIT", 0)}
    assert license_scan.find_licenses(nothing).count() == 0


def test_full_licenses_match_with_other_titles_and_holders(spark):
    folder = license_scan.Path(license_scan.__file__).parent / "licenses"
    text = {p.stem: p.read_text() for p in folder.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause"} <= set(text)
    bsd = text["BSD-3-Clause"].replace("the copyright holder nor", "Some Company nor").replace("1. Red", "* Red")
    given = [(name, t) for name, t in text.items()] + [
        ("MIT", text["MIT"].replace("MIT License", "The MIT License (MIT)", 1)),
        ("BSD-2-Clause", f"BSD 2-Clause License\n\n{text['BSD-2-Clause']}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2020, Some Company\nAll rights reserved.\n{bsd}"),
        ("ISC", text["ISC"].replace("ISC License", "", 1)),
        ("Apache-2.0", text["Apache-2.0"].partition("APPENDIX")[0]),
        ("GPL-2.0", text["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307")),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(given)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_scan.find_licenses(docs).where("line is null").collect())
    assert found == [(i, name) for i, (name, _) in enumerate(given)]


def test_packing_is_gapless_within_capacity_and_meets_its_bound(docs, nothing):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in corpus()}
    for group_rows in (100_000, 5):
        rows = packing.pack(packing.token_pieces(docs, BYTE_BPE, 256), 256, group_rows=group_rows).collect()
        pieces: dict[int, list] = {}
        bins: dict[int, list] = {}
        for r in rows:
            pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
            bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
            assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        for doc, found in pieces.items():
            assert [p for p, _, _ in sorted(found)] == list(range(len(found)))
            assert sum(n for _, _, n in found) == len(ids[doc])
            assert len(found) == 1 or all(n == 256 for p, _, n in found if p)
        for found in bins.values():
            ends = [0, *np.cumsum([n for _, n in sorted(found)])]
            assert [o for o, _ in sorted(found)] == ends[:-1] and ends[-1] <= 256
        if group_rows > len(rows):
            assert len(bins) == packing.fewest_bins(np.array([r.length for r in rows]), 256)
    assert packing.pack(packing.token_pieces(nothing, BYTE_BPE)).count() == 0


def test_bound_never_exceeds_a_real_packing():
    draw = np.random.default_rng(3)
    for _ in range(50):
        lengths = draw.integers(1, 41, draw.integers(1, 40))
        bins, _ = packing.best_fit_decreasing(lengths, 40)
        assert packing.fewest_bins(lengths, 40) <= bins.max() + 1
    assert packing.fewest_bins(np.array([21, 21, 21]), 40) == 3


def plain_line_dedup(texts: dict[int, str], least: int) -> dict[int, str]:
    lines = {d: t.split("\n") for d, t in texts.items()}
    wordy = {d: [i for i, x in enumerate(ls) if WORD.search(x)] for d, ls in lines.items()}
    seen: set[tuple] = set()
    out = {}
    for d, at in wordy.items():
        gone = set()
        for a in range(len(at)):
            for b in range(a + 1, len(at) + 1):
                run = tuple(lines[d][i] for i in at[a:b])
                if sum(len(x.encode().split()) for x in run) >= least:
                    if run in seen:
                        gone |= set(at[a:b])
                    seen.add(run)
        out[d] = "\n".join(x for i, x in enumerate(lines[d]) if i not in gone)
    return out


def test_line_dedup_matches_a_search_of_all_runs(spark, nothing):
    draw = random.Random(4)
    texts = {d: "\n".join(draw.choice(["a b c d", "e f g", "h", "", "i j k l m n o p q r s", "t u"]) for _ in range(draw.randrange(12))) for d in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("row", F.lit(1))
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs, min_words=6).collect()}
    assert found == plain_line_dedup(texts, 6)


def test_line_dedup_of_odd_rows(spark, nothing):
    line = made_up(15, 1)
    rows = [(1, line), (1, line), (2, f"{line}\nx"), (None, "q"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, line_dedup.remove_repeated_lines(docs).collect()), key=str)
    assert found == sorted([(1, line), (1, line), (2, "x"), (None, "q"), (3, None), (4, "")], key=str)
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_archives_round_trip(spark, monkeypatch):
    big = "<p>" + "é" * 600
    rows = [(1, "http://a/b c", big), (2, "http://a/\r\nX: y", big), (9, None, big), (-3, "u", "<p>"), (4, "u", "<p>"), (5, None, None), (None, "n", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archive.read_archives(web_archive.write_archives(pages), slice_records=2).collect()
    assert len(found) == len(rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in found:
        payload = html[r.page_id]
        revisit = r.page_id in (1, 2, None)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert web_archive.read_archives(web_archive.write_archives(pages.where("false"))).count() == 0


def test_zip_directory_in_its_64_bit_form(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = tmp_path / "package.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as z:
        z.writestr("first", b"x" * 50)
        z.writestr("second", b"y" * 20)
        z.writestr("squeezed", b"z" * 90, zipfile.ZIP_DEFLATED)
    with web_archive.FileSystem.from_uri(str(path))[0].open_input_file(str(path)) as f:
        members = web_archive.zip_members(f)
        assert {n: f.read_at(size, at) for n, (at, size) in members.items()} == {"first": b"x" * 50, "second": b"y" * 20}


def test_token_store_round_trip(docs, spark, nothing):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    rows = docs.select(F.col("doc_id").alias("key"), "text")
    twice = rows.union(spark.createDataFrame([(3, "again"), (None, "no key")], rows.schema))
    store = token_store.write_store(twice, BYTE_BPE, end_id=2, keys_per_index=4)
    expected, at = [], 0
    found = token_store.read_ids(store, twice.select("key").distinct()).orderBy("start").collect()
    for r in found:
        expected.append(at)
        at += len(r.ids) // 4
    assert [r.start for r in found] == expected
    assert [r.key is None or r.key for r in found] == [True, *sorted([i for i, _ in corpus()] + [3])]
    texts: dict = {}
    for i, t in [*corpus(), (3, "again"), (None, "no key")]:
        texts.setdefault(i, []).append(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
    for i, stored in texts.items():
        assert sorted(stored) == sorted(bytes(r.ids) for r in found if r.key == i)
    unknown = spark.range(1000, 3000).select(F.col("id").alias("key"))
    assert token_store.read_ids(store, unknown).count() == 0
    empty = token_store.write_store(rows.where("false"), BYTE_BPE, end_id=2)
    assert token_store.read_ids(empty, rows.select("key")).count() == 0


def test_encoder_agrees_with_the_tokenizer():
    texts = ["it's a_b c__d 'twas ''s x!?.y 12ab3 \t\n  a  b\n\n c", "naïve—dash “quoted” text’s", "á b  c d  e", "  in  ", "$5.00", "an <|endoftext|>end. <|endoftext|>"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(f"{os.environ['TOKENIZER_DIR']}/{name}", remember=5, portion=40)
        for given in (texts * 2, texts[::-1], [], [None], ["", None, "a\0b. c", "x" * 500 + " y, z.", "e. \u0301f.\u0301 g"]):
            found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(given, pa.string()))]
            assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in given]


def test_rule_ledger_measures_and_ablates(docs, nothing):
    ledger = quality_rules.rule_ledger(docs)
    found = {r.doc.doc_id: r for r in ledger.collect()}
    for i, t in corpus():
        w = WORD.findall(t or "")
        grams = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        repeated = {j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(k, k + 3)} if len(w) < 1000 else None
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert repeated is None or r.n_repeat_words == len(repeated)
        assert bool(r.failures & 1) == (len(w) < 50)
    cost = {r.rule: (r.n_broken, r.n_only_this_rule) for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    base = [r.failures & 3 for r in found.values()]
    assert cost["too_short"] == (sum(b & 1 for b in base), base.count(1))
    assert quality_rules.rule_ledger(nothing).count() == 0


def test_secret_scan_skips_what_the_ledger_has_seen(spark):
    hexes = "0123456789abcdef" * 2
    rows = [
        ("a", f"é token = 'abcdefgh12' and AKIA{'B7' * 8}"),
        ("b", f"é token = 'abcdefgh12' and AKIA{'B7' * 8}"),
        ("c", f"{hexes} PassWord:short {hexes}0 token==={hexes}"),
        ("d", None),
        (None, "secret=1234567"),
    ]
    versions = spark.createDataFrame(rows, "path string, content string")
    ledger = new_folder(spark, "ledger")
    kinds = {
        path: [(s.kind, s.start, s.stop) for s in spans]
        for path, _, spans in secret_scan.scan_versions(versions, ledger).collect()
    }
    assert kinds["a"] == kinds["b"] == [("assign", 2, 21), ("access", 27, 47)]
    assert kinds["c"] == [("hex", 0, 32), ("hex", 48, 81), ("assign", 82, 122), ("hex", 90, 122)]
    assert kinds["d"] == kinds[None] == []
    assert spark.read.parquet(ledger).count() == 4
    more = versions.union(spark.createDataFrame([("e", "new text"), ("f", rows[0][1])], versions.schema))
    assert secret_scan.scan_versions(more, ledger).count() == 7
    assert spark.read.parquet(ledger).count() == 5
    assert secret_scan.scan_versions(versions.where("false"), new_folder(spark, "ledger")).count() == 0


def test_secret_scan_counts_a_repeated_version_once(spark):
    # The token is made up for this test.
    rows = [("a", "token=abcdefgh12"), ("a", "other"), ("a", "token=abcdefgh12"), ("b", "token=abcdefgh12")]
    versions = spark.createDataFrame(rows, "path string, content string")
    found = secret_scan.scan_versions(versions, new_folder(spark, "ledger")).collect()
    assert sorted((r.path, [(s.start, s.stop) for s in r.spans]) for r in found) == [
        ("a", []),
        ("a", [(0, 16)]),
        ("a", [(0, 16)]),
        ("b", [(0, 16)]),
    ]


def test_long_benchmark_passages_keep_their_place_and_length(spark):
    item = made_up(300, 50, 100_000).split()
    edited = [w if i % 70 else "changed" for i, w in enumerate(item)]
    rows = [(1, "three other words " + " ".join(item) + " and more"), (2, " ".join(["x"] * 100 + edited)), (3, " ".join(item[:100] + ["y"] * 90 + item[190:]))]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, " ".join(item))], "item_id long, text string"))
    got = {r.doc_id: (r.start, r.n_words, r.n_equal) for r in found.collect()}
    assert got == {1: (3, 300, 300), 2: (101, 299, 295), 3: (190, 110, 110)}


def test_a_common_passage_is_spread_over_all_groups(spark):
    """60 chunks of documents, of which a third hold one passage between words of their own."""
    passage = made_up(40, 60, 100_000)
    rows = [(i, f"{made_up(30, 100 + i, 100_000)} {passage if i % 3 == 0 else ''} {made_up(30, 5000 + i, 100_000)}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chunks = in_chunks(docs, exact_copies(docs), docs_per_chunk=10)
    told = spread_of_grams(chunks, lambda text: np.unique(substring_dedup.seeds_of_windows(word_hashes(text), 13)[1]))
    sent = chunks.docs.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(
        lambda chunk, told: substring_dedup._suffixes_of(chunk, told, 13, 15, 16), "group long, chunk long, doc_id long, start long, n long, words binary"
    )
    sizes = [r["count"] for r in sent.groupBy("group").count().collect()]
    assert len(sizes) == 15 and max(sizes) < 3 * sum(sizes) / 15
