"""Ids of one earthquake, against groups joined one tie at a time. The ids are made up."""

import random

from quakecat.operators import aliases
from quakecat.operators.aliases import event_aliases


def test_ties_chain_over_ids_that_are_not_archived(spark):
    draw = random.Random(4)
    archived = [f"aa{n}" for n in range(120)]
    others = [f"zz{n}" for n in range(60)] + ["00first"]
    rows = [(i, None) for i in archived[:10]] + [(archived[0], ""), (archived[1], " , ,")]
    rows += [(draw.choice(archived[10:]), ",".join(["", *(f" {x}\t" for x in draw.choices(archived[10:] + others * 2, k=draw.randint(0, 2))), ""])) for _ in range(140)]
    rows += rows[:30]
    groups = {}
    for event, listed in rows:
        joined = {event} | {x.strip() for x in (listed or "").split(",") if x.strip()}
        for x in list(joined):
            joined |= groups.get(x, set())
        groups.update(dict.fromkeys(joined, joined))
    known = {event for event, _ in rows}
    expected = {(i, min(groups[i] & known), len(groups[i] & known)) for i in known}
    found = event_aliases(spark.createDataFrame(rows, "id string, ids string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(known)
    assert max(n for *_, n in expected) > 2


def test_only_ids_with_company_are_grouped(spark, monkeypatch):
    ties = []
    group = aliases.connected_components
    monkeypatch.setattr(aliases, "connected_components", lambda edges, *names: ties.append(edges.count()) or group(edges, *names))
    rows = [(f"aa{n:02d}", f",aa{n:02d},own{n},other{n},") for n in range(50)] + [("bb", ",own7,")]
    found = {r.id: (r.event_id, r.archived_ids) for r in event_aliases(spark.createDataFrame(rows, "id string, ids string")).collect()}
    assert found == {f"aa{n:02d}": (f"aa{n:02d}", 1 + (n == 7)) for n in range(50)} | {"bb": ("aa07", 2)}
    assert ties == [1]
