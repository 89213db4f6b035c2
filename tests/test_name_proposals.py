"""Proposed standard names against comparing every pair of spellings."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from workforge.plans import jobs


def _runs(spelling: str) -> set[str]:
    padded = f"  {spelling} "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_proposals_match_all_pairs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    key = lambda x: x.strip(" ").lower()
    aliases = [r for r in jobs.warehouse(spark, data_dir).aliases.collect() if r.kind in ("department", "location")]
    known = {(r.kind, key(r.standard_name)): r.standard_name for r in aliases} | {(r.kind, key(r.alias)): r.standard_name for r in aliases}
    standards, listed = {(r.kind, key(r.standard_name)) for r in aliases}, {(r.kind, key(r.alias)): r.standard_name for r in aliases}
    rows = defaultdict(int, dict.fromkeys(listed, 0))
    for r in jobs.standardize_names(spark, data_dir).collect():
        rows[r.column_name, key(r.original_value)] += r.rows
    want = {}
    for (kind, spelling), n in rows.items():
        if (kind, spelling) not in standards:
            own = _runs(spelling)
            alike = [(-len(own & _runs(o)) / len(own | _runs(o)), name) for (k, o), name in known.items() if k == kind and o != spelling and own & _runs(o)]
            apart, name = min(alike, default=(0, None))
            want[kind, spelling] = (n, listed.get((kind, spelling)), name, -apart)
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.propose_standard_names(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:3] == v[:3] and got[k][3] == pytest.approx(v[3]) for k, v in want.items())
    assert sum(v[1] == v[2] for v in want.values() if v[1]) > len(listed) // 3
