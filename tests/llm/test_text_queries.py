"""The text jobs' digests, counts and spans against plain Python, over one small table.

All texts and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

import pytest

from parcelscope.llm import queries, secret_scan
from parcelscope.llm.common import new_folder

from .test_text_operators import WORD, corpus, made_up


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


TEXTS = dict(
    corpus()
    + [
        (100, f"# {made_up(60, 20)} $5 | <b> 100% & more {'0123456789abcdef' * 2}ff"),
        (101, f"API_KEY: 'abcd1234efgh' 😀 passwd=short token=x secret = \"long.enough/value\" AKIA{'Z9' * 8}"),
        (102, f"{made_up(90, 21)}\n{made_up(90, 21)}"),
        (103, lower_ascii("Two Words").upper()),
        (104, "ÄÖ two"),
        (105, "äö two"),
    ]
)


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "en", "made up") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def by_id(df):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    return {r.doc_id: r for r in rows}


def test_quality_ledger(spark, location):
    for i, r in by_id(queries.quality_ledger(spark, location)).items():
        text = TEXTS[i] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        count = {}
        for w in windows:
            count[w] = count.get(w, 0) + 1
        repeated = {j for k, w in enumerate(windows) if count[w] > 1 for j in range(k, k + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_secret_findings(spark, location):
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    found = by_id(queries.secret_findings(spark, location))
    for i, r in found.items():
        spans = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, TEXTS[i] or "")
            if len(m[group]) >= least
        ]
        joined = [s for *_, s in sorted(spans)]
        assert r.base_sha256 == sha256(",".join(joined))
        assert set(joined) <= set(r.spans.split(","))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in joined) for k in kinds)
    assert found[101].n_assign == 2 and found[101].n_access == found[100].n_hex == 1


def test_secret_findings_with_an_earlier_ledger(spark, location):
    ledger = new_folder(spark, "ledger")
    first = queries.secret_findings(spark, location, ledger).collect()
    n = spark.read.parquet(ledger).count()
    assert sorted(queries.secret_findings(spark, location, ledger).collect()) == sorted(first)
    assert spark.read.parquet(ledger).count() == n


def test_known_key_formats_and_random_strings(spark):
    mixed = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0fG3hJ6kL9n"  # 40 characters, made up for the test
    texts = {
        "github": f"ghp_{mixed[:36]}",
        "gitlab": f"glpat-{mixed[:20]}",
        "slack": f"xoxb-{mixed[:12]}",
        "google": f"AIza{mixed[:35]}",
        "stripe": f"sk_live_{mixed[:24]}",
        "web_token": f"eyJ{mixed[:12]}.eyJ{mixed[:12]}.{mixed[:20]}",
        "url_login": "postgres://reader:hunter22@db.example/x",
        "random": mixed,
        "none": f"{'AbstractFactoryOfVeryLongNames' * 2} {mixed * 4} https://example.org:80/a@b {'xy1' * 20} 2023-07-14-{'A-Long-Title-' * 4}",
    }
    versions = spark.createDataFrame(list(texts.items()), "path string, content string")
    found = {r.path: [(s.kind, s.stop) for s in r.spans] for r in secret_scan.scan_versions(versions, new_folder(spark, "ledger")).collect()}
    ends = {kind: len(text) for kind, text in texts.items()} | {"url_login": texts["url_login"].index("@") + 1}
    assert found == {kind: [] if kind == "none" else [(kind, ends[kind])] for kind in texts}


def test_near_duplicates(spark, location):
    sets = {}
    for i, text in TEXTS.items():
        w = WORD.findall(lower_ascii(text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = by_id(queries.near_duplicates(spark, location))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_texts_without_repeats(spark, location):
    first = {}
    words = {i: WORD.findall(TEXTS[i] or "") for i in sorted(TEXTS)}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, r in by_id(queries.texts_without_repeats(spark, location)).items():
        w = words[i]
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept_sha256 == sha256(" ".join(x for j, x in enumerate(w) if j not in gone))


def test_exact_duplicates(spark, location):
    same = {}
    for i, text in TEXTS.items():
        same.setdefault(lower_ascii(text or ""), []).append(i)
    for i, r in by_id(queries.exact_duplicates(spark, location)).items():
        text = lower_ascii(TEXTS[i] or "")
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same[text]), len(same[text]), i == max(same[text]), sha256(text))
