"""Repaired conversations against a search over all edits, on made-up rows."""

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from tallyspark.llm import conversation_repair as repair

SCHEMA = "conv_id string, turn int, role string, text string, line string"


def _conversations():
    """Made-up conversations with blank, repeated and broken-off rows, odd roles and null turns."""
    rng = random.Random(4)
    texts = ["Fine.", "Really?", "and then", "no!  \n", "", " \t", None, "é", "x" * 50 + "."]
    for c in range(120):
        roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""][: 2 + c % 7]
        turns = rng.sample(range(40), rng.randrange(1, 9))
        for i, turn in enumerate(turns):
            row = (f"c{c}", None if c % 9 == 0 and i == 0 else turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Text {i}.", "x")
            yield from [row] * rng.choice([1, 1, 1, 1, 3])


def _plain(rows):
    """What the report and the repaired lines must be, by trying all edits."""
    rows = sorted(((turn, role or (" " if role is None else ""), " " if text is None else text) for _, turn, role, text, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, added):
        """(cost, letters, lines) from row i on, after a row of initial ``last``."""
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        name = {"u": "user", "a": "assistant"}[follows[last]]
        if added < 3:
            cost, letters, lines = best(i, follows[last], added + 1)
            options.append((cost + 2, "I" + letters, ((name, ""), *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, lines = best(i + 1, last, 0)
            options.append((cost + 3, "D" + letters, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = int(faults[i] == "truncated")
                cost, letters, lines = best(i + 1, follows[last], 0)
                options.append((cost + 2 + extra, "R" + letters, ((name, text), *lines)))
                if role[:1] == follows[last] or (role[:1] == "s" and last == ""):
                    cost, letters, lines = best(i + 1, role[0], 0)
                    options.append((cost + extra, "K" + letters, ((role, text), *lines)))
        return min(options, default=(10**9, "", ()))

    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters, lines = best(0, "", 0)
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, letters), lines


@pytest.mark.parametrize("piece", [1 << 16, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE_ROWS", piece)
    rows = list(_conversations())
    grouped = defaultdict(list)
    for row in rows:
        grouped[row[0]].append(row)
    want = {c: _plain(own) for c, own in grouped.items()}
    report, repaired = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    got = {r.conv_id: tuple(r[c] for c in columns) for r in report.collect()}
    assert got == {c: told for c, (told, _) in want.items()}
    lines = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.line)):
        lines[r.conv_id].append((r.role, r.text))
    assert lines == {c: list(own) for c, (_, own) in want.items() if own}
    digests = {r.conv_id: r.sha256 for r in repair.digest_conversations(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(map(":".join, own)).encode()).hexdigest() for c, own in lines.items()}


def test_odd_rows(spark):
    # Made up: one conversation without an id, one row repeated very often, and no rows at all.
    rows = [(None, 1, "user", "Hi.", ""), (None, None, "assistant", "Yes.", "")]
    copies = spark.range(300_000).selectExpr("'big' AS conv_id", "7 AS turn", "'user' AS role", "'Again.' AS text", "'' AS line")
    report, repaired = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).union(copies))
    got = {r.conv_id: r for r in report.collect()}
    assert (got["big"].duplicate, got["big"].illegal, got["big"].gaps) == (299_999, 299_999, 0)
    assert got["big"].audit == "K" + "D" * 299_999 + "I"
    assert (got[None].audit, got[None].cost, got[None].illegal) == ("IKKI", 4, 0)
    report, repaired = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0


def test_powers_equal_single_steps():
    ahead = repair.np.array(repair.AT_END)
    for symbol in range(9):
        step = ahead
        for count in range(1, 20):
            step = repair.advance(symbol, 1, step)
            assert (repair.advance(symbol, count, ahead) == step).all()
