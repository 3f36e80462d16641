import hashlib
import re
from collections import defaultdict

import pytest

from tallyhub.llm import exact


def brute_force(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0, i))
    out = []
    for text, members in groups.items():
        keep = min(members)[3]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(m[3], keep, len(members), m[3] == keep, digest) for m in members]
    return sorted(out, key=str)


ROWS = [
    (1, "a b"), (2, "ab"), (3, "a\tb "), (4, "ab "), (5, None), (6, ""), (7, " \n"), (8, "AB"), (9, "long " * 9000),
    (10, "long" * 9000), (11, "x"), (11, "x"), (None, "ab"), (None, "only"), (12, "é"), (13, "é"),
] + [(i, "many copies") for i in range(100, 300)]


@pytest.mark.parametrize("most_bits", [exact.MOST_BITS, exact.LEAST_BITS, 8])
def test_groups_equal_brute_force(documents, monkeypatch, most_bits):
    """A filter that is far too small must not change the result."""
    monkeypatch.setattr(exact, "MOST_BITS", most_bits)
    got = exact.exact_duplicates(documents(ROWS).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(ROWS)


def test_only_possible_repeats_are_grouped(documents):
    got = exact.exact_duplicates(documents([(i, f"text {i}") for i in range(500)] + [(900, "text1")]))
    assert {r.doc_id for r in got.where("group_size > 1").collect()} == {1, 900}


def test_no_documents(documents):
    assert exact.exact_duplicates(documents([])).collect() == []
