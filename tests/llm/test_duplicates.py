"""Near-duplicates and repeated strings against comparisons of all texts."""

import random
import re

import pytest

from eraflow.llm.components import connected_components
from eraflow.llm.near_duplicates import near_duplicates
from eraflow.llm.repeats import documents_cut, without_repeats
from eraflow.llm.suffix_array import maximal_repeats
from tests.llm.conftest import ODD_TEXTS


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest_reachable(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.fixture(scope="module")
def near_copies():
    """Texts of invented words, and copies with some words changed."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    for _ in range(15):
        words = [word() for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 8)):
            texts.append(" ".join(word() if rng.random() < 0.04 else w for w in words))
    return texts + texts[:5] + ODD_TEXTS


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_those_of_all_pairs(documents, near_copies, words):
    rows = {r.doc_id: r for r in near_duplicates(documents(near_copies), words=words).collect()}
    sets = [shingles(t, words) for t in near_copies]
    assert [rows[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(sets))] == smallest_reachable(sets, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(60, 59), (3, 3), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 61)}


def test_maximal_repeats_equal_all_substrings():
    rng = random.Random(2)
    for _ in range(60):
        texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(3)]
        joined = [c for i, t in enumerate(texts) for c in [*t, 1000 + i]][:-1]
        places = {}
        for i in range(len(joined)):
            for j in range(i + 2, len(joined) + 1):
                if joined[j - 1] >= 1000:
                    break
                if joined[i] < 1000:
                    places.setdefault(tuple(joined[i:j]), []).append(i)
        around = lambda s, at: ({joined[i - 1] if i else -1 for i in at}, {joined[i + len(s)] if i + len(s) < len(joined) else -1 for i in at})
        want = {(len(s), tuple(at)) for s, at in places.items() if len(at) > 1 and all(len(x) > 1 for x in around(s, at))}
        assert {(n, tuple(sorted(at.tolist()))) for n, at in maximal_repeats(texts, 2)} == want


def left_over(texts, least):
    """Each text's bytes without those in strings that start earlier."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - least + 1):
            part = data[i : i + least]
            if part in seen:
                gone[i : i + least] = b"\1" * least
            seen.add(part)
        out.append((bytes(b for b, g in zip(data, gone, strict=True) if not g), len(re.findall(b"\x01+", bytes(gone)))))
    return out


@pytest.mark.parametrize("most_contexts", [4096, 2])
def test_repeats_equal_a_comparison_of_all_strings(documents, most_contexts):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefghij ", k=230))
    invented = ["".join(rng.choices("abcdefghijk é", k=rng.randint(0, 300))) for _ in range(40)]
    texts = [t + passage[rng.randint(0, 60) :] + t[::-1] if i % 3 else t for i, t in enumerate(invented)]
    texts += texts[:4] + [t for t in ODD_TEXTS if len(t or "") < 5000]
    got = without_repeats(documents(texts), least=100, most_contexts=most_contexts).orderBy("doc_id").collect()
    want = left_over(texts, 100)
    assert [(bytes(r.kept), r.n_spans) for r in got] == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)


def test_cut_documents_keep_their_columns(documents):
    docs = documents(ODD_TEXTS)
    cut = documents_cut(docs).orderBy("doc_id").collect()
    assert cut[0].asDict().keys() == set(docs.columns) and [r.text for r in cut[:3]] == ["", "", " \t\n"]
    assert cut[-1].text == "" and cut[-1].row == "other"
    assert documents_cut(docs.limit(0)).count() == near_duplicates(docs.limit(0)).count() == 0
