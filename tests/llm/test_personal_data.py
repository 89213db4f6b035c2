"""Personal data against the bare patterns, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from workforge.llm.personal_data import CERTAIN, document_personal_data, find_spans, passes_luhn, passes_mod_97

BARE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _expected(text: str) -> list[tuple[int, int, int]]:
    found = []
    for number, (kind, pattern) in enumerate(BARE.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
            passes = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if passes[kind]:
                found.append((m.start(), number, m.end()))
    return sorted(found)


def test_certain_kinds_match_the_bare_patterns():
    r = random.Random(3)
    pieces = ["a@b.c", "@", ".", "_x", "é", "İ", " ", "-", "+1", "555", "(", ")", "4111 1111 1111 1111", "0", "127.0.0.1", "256", "007", "\n", "Zz%", "--"]
    for _ in range(4000):
        text = "".join(r.choices(pieces, k=r.randint(0, 14)))
        got = [(start, CERTAIN.index(kind), end) for kind, start, end, _ in find_spans(text) if kind in CERTAIN]
        assert got == _expected(text), text


def test_long_runs_take_no_longer_than_their_length():
    for run in ("a", "1", "1.", "a@", "+1", "- "):
        assert find_spans(run * 300_000) is not None


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97("GB83WEST12345698765432")


def test_context_decides_where_a_pattern_does_not():
    kinds = lambda text: [s[0] for s in find_spans(text)]
    assert kinds("my ssn is 123-45-6789.") == ["ssn"]
    assert kinds("part 123-45-6789.") == []
    assert kinds("call (212) 555-0187 now") == ["local_phone"]
    assert kinds("item 212-555-0187 now") == []
    assert kinds("call +1 (212) 555-0187 now") == ["phone"]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32, thanks") == ["iban"]
    plain, rated = find_spans("at 10.0.0.1 today")[0][3], find_spans("version 10.0.0.1 today")[0][3]
    assert rated < plain


def test_document_columns(spark, tmp_path):
    # Made-up personal data.
    texts = [None, "", "é a@b.cd, 10.0.0.1 and a@b.cd", "ssn 123-45-6789, +1 212 555 0187", "é a@b.cd, 10.0.0.1 and a@b.cd"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(got.items())] == [(0, 0, 0, 0), (0, 0, 0, 0), (2, 1, 0, 0), (0, 0, 0, 1), (2, 1, 0, 0)]
    assert got[2].spans == "email:2:8,ip:10:18,email:23:29"
    assert got[2].base_sha256 == hashlib.sha256(got[2].spans.encode()).hexdigest()
    assert got[3].spans == "ssn:4:15,phone:17:32"
    assert got[3].base_sha256 == hashlib.sha256(b"phone:17:32").hexdigest()
    assert got[0].base_sha256 == hashlib.sha256(b"").hexdigest()
