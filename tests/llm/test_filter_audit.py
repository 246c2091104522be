"""The filter audit against brute force over documents, on small odd tables."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

from odd_documents import no_documents, odd_documents

from smogwatch.llm.filter_audit import audit_filters

LABELS = "doc_id long, quality int, toxic int, text string"


def failed_filters(docs) -> list[set]:
    out = []
    for row in docs:
        text = row.text or ""
        words = [word.decode() for word in text.encode().split()]
        earlier = any(other.doc_id is not None and (row.doc_id is None or other.doc_id < row.doc_id)
                      for other in docs if (other.text or "") == text)
        checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in text for c in "#$%&*|"), "E": earlier}
        out.append({letter for letter, fails in checks.items() if fails})
    return out


def brute_audit(docs, labels) -> dict:
    failed, parts = failed_filters(docs), defaultdict(list)
    # Rows with the same id and text belong to the first of their sources.
    for row, bad in zip(docs, failed):
        part = min(other.source or "" for other in docs if (other.doc_id, other.text or "") == (row.doc_id, row.text or ""))
        quality, toxic = labels.get(row.doc_id, (0, 0))
        parts[part].append((bad, quality == 1, toxic == 1))
    out = {}
    for part, rows in parts.items():
        removed_in_all = defaultdict(int)
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                before = set(order[:step - 1])
                removed = [r for r in rows if letter in r[0] and not before & r[0]]
                removed_in_all[letter] += len(removed)
                out[part, "".join(order), step] = [
                    sum(not (before | {letter}) & r[0] for r in rows), len(removed), sum(letter in r[0] and bool(before & r[0]) for r in rows),
                    sum(r[0] == {letter} for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed)]
        for key in [key for key in out if key[0] == part]:
            out[key].append(removed_in_all[key[1][key[2] - 1]])
    return out


def test_audit_equals_brute_force(spark):
    docs = odd_documents(spark)
    labels = {i: (i % 2, i % 3 == 0) for i in [*range(0, 14), *range(100, 125)]}
    table = [(i, q, int(t), "x") for i, (q, t) in labels.items()] + [(1, 0, 0, "repeated"), (None, 1, 1, None), (120, None, None, "")]
    found = audit_filters(docs, spark.createDataFrame(table, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == brute_audit(docs.collect(), labels)
    assert len(found) == 600 * len({r.part for r in found})


def test_audit_of_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(no_documents(spark), labels).count() == 0
    assert audit_filters(odd_documents(spark).limit(3), labels).where("good_lost + toxic_lost > 0").count() == 0
