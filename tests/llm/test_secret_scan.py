"""Secret scans against a plain search, and the ledger that spares repeated ones. All secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from poolwise.llm.secret_scan import BASE_RULES, RULES, findings_by_path, scan_into_ledger, secrets_in_documents

PIECES = [
    "password=", "api_key: '", 'TOKEN" : "', "secret", "=", ":", " ", "\n", "'", "abcdefgh", "short", "AKIA", "AKIA0123456789AB",
    "0123456789abcdef" * 2, "deadbeef" * 5, "é", "你好", "𝔸", "x", "Zz9+/_.=-",
]


def plainly(text: str) -> list[tuple[int, str, int]]:
    """start, kind and end of the base secrets of a text."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(start, ("assign", "access", "hex")[kind], end) for start, kind, end in sorted(found)]


def test_base_secrets_match_a_plain_search(spark):
    rng = random.Random(11)
    texts = {n: "".join(rng.choices(PIECES, k=rng.randint(0, 40))) for n in range(400)}
    rows = secrets_in_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plainly(texts[row["doc_id"]])
        listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), (texts[row["doc_id"]], listed, row["spans"])
        assert [row[f"n_{kind}"] for kind in ("assign", "access", "hex")] == [
            sum(kind == other for _, other, _ in spans) for kind in ("assign", "access", "hex")
        ]


def test_ledger_spares_what_was_scanned(spark, tmp_path):
    place = f"{tmp_path}/ledger"
    versions = lambda *rows: spark.createDataFrame(rows, "path string, content string")
    first = versions(("a", "token=abcdefgh"), ("b", "token=abcdefgh"), ("c", None))
    assert scan_into_ledger(first, place).count() == 2
    assert scan_into_ledger(first, place).count() == 2
    more = first.union(versions(("d", "AKIA0123456789AB")))
    assert scan_into_ledger(more, place).count() == 3
    # Another rule set scans everything again and leaves the findings of the first alone.
    ledger = scan_into_ledger(more, place, BASE_RULES[1:])
    assert ledger.count() == 6
    kinds = lambda rules: {r["path"]: [f["kind"] for f in r["findings"]] for r in findings_by_path(more, ledger.union(ledger), rules).collect()}
    assert kinds(RULES) == {"a": ["assign"], "b": ["assign"], "c": [], "d": ["access"]}
    assert kinds(BASE_RULES[1:]) == {"a": [], "b": [], "c": [], "d": ["access"]}
    assert findings_by_path(more, ledger).count() == 4
